"""The main text of web pages, told from everything around it by a recurrent block labeller."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tideline.llm.block_labeller import train_labeller
from tideline.llm.blocks import PageReader
from tideline.llm.tables import map_columns


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row per page: page_id, url, text, n_chars.

    ``text`` joins the page's main text blocks in their order with line feeds:
    headings, paragraphs, lists and tables of the article, but no menus,
    headers, notices, adverts, sidebars, forms, comments and footers.  Within a
    block, character references are decoded and white space runs are one space.
    A null or empty page, or one without main text, has an empty text.  Pages
    are read to their end, whatever their length, and each on its own, so rows
    that repeat an id or a page are answered alike.
    """
    shared = pages.sparkSession.sparkContext.broadcast(train_labeller())

    def extract(columns: dict[str, list]) -> dict[str, list]:
        reader = PageReader()
        for page in columns["html"]:
            reader.read(page)
        chosen, texts, at = shared.value.scores(reader) >= threshold, [], 0
        for count in reader.counts:
            texts.append("\n".join(reader.texts[i] for i in range(at, at + count) if chosen[i]))
            at += count
        return {"page_id": columns["page_id"], "url": columns["url"], "text": texts, "n_chars": [len(text) for text in texts]}

    return map_columns(pages.select("page_id", "url", "html"), extract, "page_id long, url string, text string, n_chars long")
