"""Main text of web pages; the pages are made up for the test."""

import numpy as np

from tideline.llm.block_labeller import PageInput, train_labeller
from tideline.llm.blocks import PageReader
from tideline.llm.layouts import practice_page
from tideline.llm.main_text import extract_main_text

PAGE = """<!DOCTYPE html><html><head><title>Tea</title><style>p{}</style><script>var x = "</p><p>no";</script></head><body>
<nav class="menu"><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav><!-- <p>hidden</p> -->
<div class="cookie-notice"><p>We use cookies.</p></div>
<article><h1>How to &amp; why</h1><p title="a > b">First   <b>par</b>agraph&nbsp;of<br>the&#32;story.<p>Second &lt;one&gt;, 3 < 4.</p>
<div class="advert">Buy now</div><p>Third paragraph, which goes on for a while about tea.</p></article>
<section class="comments"><p>Posted by someone: I like tea.</p></section>
<form class="newsletter"><label>Your email</label></form><footer>&copy; Tea</footer></body></html>"""


def read(page):
    reader = PageReader()
    reader.read(page)
    return reader.texts


def test_blocks_follow_the_rules_of_html():
    assert read("<ul><li>a<li>b</ul>c<p>d<div>e</p>f") == ["a", "b", "c", "d", "e", "f"]
    assert read('x<p class=">">y</p') == ["x", "y"] and read("a <b>b</b>c<!-- d") == ["a bc"]
    assert read("<script>if (a</b) x</script>y<textarea>z") == ["y"] and read("1 < 2 &amp 3 &am") == ["1 < 2 & 3 &am"]
    assert read(None) == read("") == read("<p> \n </p>") == []


def test_main_text_of_odd_pages(spark):
    deep = "<div>" * 3000 + "<p>word</p>" + "</x>" * 3000
    long = "<article>" + "<p>some words here and there</p>" * 20_000 + "</article>"
    rows = [(1, "u", PAGE, "x"), (1, "u", PAGE, "x"), (2, None, None, None), (3, "", "", ""), (4, "v", deep, ""), (5, "v", long, "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = extract_main_text(pages).collect()
    want = "How to & why\nFirst paragraph of the story.\nSecond <one>, 3 < 4.\nThird paragraph, which goes on for a while about tea."
    assert [r.text for r in got if r.page_id == 1] == [want, want]
    by_id = {r.page_id: r for r in got}
    assert by_id[2].text == by_id[3].text == "" and by_id[5].text.count("\n") == 19_999
    assert all(r.n_chars == len(r.text) for r in got) and len(got) == len(rows)
    assert extract_main_text(pages.limit(0)).count() == 0


def test_unseen_layouts_are_labelled():
    random, reader, labels = np.random.default_rng(7), PageReader(), []
    for page, known in (practice_page(random) for _ in range(200)):
        reader.read(page)
        labels += known
    assert len(labels) == len(reader.texts)
    assert ((train_labeller().scores(reader) > 0.5) == np.array(labels)).mean() > 0.98


def test_gradients_equal_differences():
    random, reader, labels = np.random.default_rng(1), PageReader(), []
    for page, known in (practice_page(random) for _ in range(3)):
        reader.read(page)
        labels += known
    model, pages, labels = train_labeller(25), PageInput(reader), np.array(labels)

    def loss():
        scores = model.scores(reader)
        return -np.log(np.where(labels == 1, scores, 1 - scores)).mean()

    for name, gradient in model.learn(pages, labels).items():
        table, at = model.tables[name], np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        kept, sides = table[at], []
        for step in (1e-5, -1e-5):
            table[at] = kept + step
            sides.append(loss())
        table[at] = kept
        assert np.isclose(gradient[at], (sides[0] - sides[1]) / 2e-5, rtol=1e-3)
