"""Find licence phrases and notices by an exact set-similarity join with templates.

Texts are read as overlapping blocks of words, and a template is found in
every block that holds enough of its distinct words, and of a notice also the
words that name the licence.  Words are ordered by how
many documents hold them, rarest first.  A block that reaches the threshold
must hold one of a template's first few words in this order, so only blocks
with such a word are looked at; blocks with too few distinct words, or whose
first common word comes too late in the template, are dropped before the
words are compared.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.tables import map_columns

# Label and wording.  Phrases must stand word for word; of a notice, four fifths of the words must stand together,
# with the name of the licence (given last; empty where the notice has none) word for word among them.
PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)
NOTICES = (
    ("apache", "Licensed under the Apache License, Version 2.0", "apache"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", ""),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "nc"),
    ("cc-by-nc", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "noncommercial"),
    ("cc-by", "Licensed under CC BY 4.0", "cc by"),
    ("cc-by", "Licensed under a Creative Commons Attribution 4.0 International License", "commons attribution"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3", "gnu"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", ""),
    ("mpl", "subject to the terms of the Mozilla Public License, version 2.0", "mozilla"),
)
NOTICE_SHARE = 0.8
# Right after the name of a licence, these make it another licence: BY-SA is not BY.
VARIANTS = frozenset((b"nc", b"sa", b"nd", b"noncommercial", b"sharealike", b"noderivatives", b"noderivs", b"non", b"share", b"no"))

# Every byte that is part of no word becomes a space: words are letters, digits and all non-ASCII characters.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


@dataclass(frozen=True)
class Template:
    label: str
    words: tuple[bytes, ...]
    phrase: bool
    name: tuple[bytes, ...] = ()

    @property
    def needed(self) -> int:
        """Distinct words that a block must share."""
        distinct = len(set(self.words))
        return distinct if self.phrase else math.ceil(NOTICE_SHARE * distinct)

    def named_in(self, block: list[bytes]) -> bool:
        """Whether the licence's name stands in the block and no variant of the licence is meant."""
        size = len(self.name)
        return not size or any(tuple(block[i: i + size]) == self.name and VARIANTS.isdisjoint(block[i + size: i + size + 1])
                               for i in range(len(block)))


TEMPLATES = (*(Template(label, tuple(words_of(t)), True) for label, t in PHRASES),
             *(Template(label, tuple(words_of(t)), False, tuple(words_of(name))) for label, t, name in NOTICES))


def word_frequencies(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> dict[bytes, int]:
    """The number of documents that hold each template word; at most one entry for each such word."""
    vocabulary = frozenset(w for t in templates for w in t.words)

    def count(columns: dict[str, list]) -> dict[str, list]:
        held = Counter(w for text in columns["text"] for w in vocabulary.intersection(words_of(text)))
        return {"word": list(held), "documents": list(held.values())}

    counts = map_columns(docs.select("text"), count, "word binary, documents long")
    return {bytes(r[0]): r[1] for r in counts.groupBy("word").agg(F.sum("documents")).collect()}


class LicenseIndex:
    """Template prefixes under the global word order."""

    def __init__(self, frequencies: dict[bytes, int], templates: tuple[Template, ...] = TEMPLATES) -> None:
        self.step = max(len(t.words) for t in templates)
        self.prefixes: dict[bytes, list[tuple[int, Template, frozenset]]] = {}
        for template in templates:
            ordered = sorted(set(template.words), key=lambda w: (frequencies.get(w, 0), w))
            for place, word in enumerate(ordered[: len(ordered) - template.needed + 1]):
                self.prefixes.setdefault(word, []).append((len(ordered) - place, template, frozenset(ordered)))
        self.rare = frozenset(self.prefixes)

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, Template]], dict[str, float]]:
        """Places of the phrases, and for each label the largest share of a template found in one block.

        Blocks hold twice the longest template's words and start every such
        length, so each template's words stand together in one of them.
        """
        places: list[tuple[int, Template]] = []
        shares: dict[str, float] = {}
        if self.rare.isdisjoint(words):
            return places, shares
        seen = set()
        for at, word in enumerate(words):
            if word not in self.rare:
                continue
            for block in {max(0, at // self.step - 1), at // self.step}:
                low = block * self.step
                distinct = None
                for most, template, members in self.prefixes[word]:
                    if most < template.needed or (block, template) in seen:
                        continue
                    seen.add((block, template))
                    distinct = distinct or frozenset(words[low: low + 2 * self.step])
                    shared = len(members & distinct) if len(distinct) >= template.needed else 0
                    if shared < template.needed:
                        continue
                    if template.phrase:
                        size = len(template.words)
                        found = [(i, template) for i in range(low, min(low + self.step, len(words) - size + 1))
                                 if words[i] == template.words[0] and tuple(words[i: i + size]) == template.words]
                        places += found
                        if not found:
                            continue
                    elif not template.named_in(words[low: low + 2 * self.step]):
                        continue
                    shares[template.label] = max(shares.get(template.label, 0.0), shared / len(members))
        return places, shares


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    ``n_base`` counts the places of the phrases, ``first_word`` and
    ``last_word`` are the word numbers where the first and last of them start,
    and ``base_labels`` their labels.  ``labels`` adds those of the notices
    found, and ``score`` is the largest share of a template found in one block
    (0 if none).  A null text counts as empty.
    """
    index = LicenseIndex(word_frequencies(docs))

    def scan(columns: dict[str, list]) -> dict[str, list]:
        out: dict[str, list] = {name: [] for name in (
            "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")}
        for text in columns["text"]:
            words = words_of(text)
            places, shares = index.scan(words)
            starts = [at for at, _ in places]
            base = {template.label for _, template in places}
            for name, value in zip(out, (
                    len(words), len(places), min(starts, default=None), max(starts, default=None),
                    ",".join(sorted(base)), ",".join(sorted(base | set(shares))), max(shares.values(), default=0.0))):
                out[name].append(value)
        return {"doc_id": columns["doc_id"], **out}

    return map_columns(docs.select("doc_id", "text"), scan,
                       "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                       "base_labels string, labels string, score double")
