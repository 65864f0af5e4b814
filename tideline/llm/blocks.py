"""HTML pages as sequences of text blocks, each with the path of elements around it."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter

# Elements that start a new line of text.
BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td "
    "tfoot th thead tr ul".split())
# Elements whose contents are not read as text.
SILENT_ELEMENTS = frozenset(
    "audio button canvas iframe noembed noframes noscript object script select style svg template textarea title video".split())
# Elements that an element of the key's kind closes, if one of them is the innermost open one.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("td", "th", "tr"),
          "tbody": ("td", "th", "tr", "thead", "tbody"), "tfoot": ("td", "th", "tr", "thead", "tbody")}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_PARTS = re.compile(r"[^\W_]+")
_ENDS = {name: re.compile(rf"</{name}[\s/>]", re.I) for name in SILENT_ELEMENTS}

FEATURES = 1 << 12
LENGTHS = 16
LINK_SHARES = 5


def feature(name: str) -> int:
    """The table row of an element, class or id name."""
    return zlib.crc32(name.encode("utf-8", "surrogatepass")) % (FEATURES - LENGTHS * LINK_SHARES) + LENGTHS * LINK_SHARES


class PathTable:
    """Distinct element paths: each is another one with one more element, which has one or more features."""

    def __init__(self) -> None:
        self.parents, self.depths, self.features = [0], [0], [[feature("page")]]
        self._known: dict[tuple[int, str, str], int] = {}

    def step(self, parent: int, name: str, attributes: str) -> int:
        """The path that leads from ``parent`` into an element."""
        key = (parent, name, attributes)
        if key not in self._known:
            names = " ".join(_NAMES.findall(attributes)).lower()
            self._known[key] = len(self.parents)
            self.parents.append(parent)
            self.depths.append(self.depths[parent] + 1)
            self.features.append([feature(f"<{name}>"), *(feature(part) for part in set(_PARTS.findall(names)))])
        return self._known[key]


class PageReader:
    """Collects the blocks of pages: ``texts``, ``paths`` (numbers in ``table``), ``shapes`` and the page's block counts."""

    def __init__(self) -> None:
        self.table = PathTable()
        self.texts: list[str] = []
        self.paths: list[int] = []
        self.shapes: list[int] = []
        self.counts: list[int] = []

    def read(self, page: str | None) -> None:
        """Add a page's blocks.  Character references are decoded and white space runs become one space."""
        page = page or ""
        before, at, linked, links = len(self.texts), 0, 0, 0
        held: list[str] = []
        open_: list[tuple[str, int]] = [("", 0)]
        open_names: Counter = Counter()

        def flush() -> None:
            nonlocal linked
            text = " ".join("".join(held).split())
            if text:
                self.texts.append(text)
                self.paths.append(open_[-1][1])
                share = min(LINK_SHARES - 1, linked * (LINK_SHARES - 1) // len(text))
                self.shapes.append(min(LENGTHS - 1, len(text).bit_length()) * LINK_SHARES + share)
            held.clear()
            linked = 0

        def hold(text: str) -> None:
            nonlocal linked
            text = html.unescape(text) if "&" in text else text
            held.append(text)
            linked += len(text) if links else 0

        def close() -> None:
            open_names[open_.pop()[0]] -= 1

        while at < len(page):
            markup = _MARKUP.search(page, at)
            hold(page[at: markup.start() if markup else len(page)])
            if not markup:
                break
            at = markup.end()
            name = (markup[2] or "").lower()
            if name == "br":
                held.append("\n")
            elif name == "a":
                links = 0 if markup[1] else 1
            elif name in SILENT_ELEMENTS and not markup[1]:
                end = _ENDS[name].search(page, at)
                at = end.start() if end else len(page)
            elif name in BLOCK_ELEMENTS:
                flush()
                if markup[1]:
                    while open_names[name]:
                        ends_here = open_[-1][0] == name
                        close()
                        if ends_here:
                            break
                elif name != "hr":
                    while open_[-1][0] == "p" or open_[-1][0] in CLOSES.get(name, ()):
                        close()
                    open_.append((name, self.table.step(open_[-1][1], name, markup[3])))
                    open_names[name] += 1
        flush()
        self.counts.append(len(self.texts) - before)
