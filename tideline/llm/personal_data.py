"""Find personal data in whole texts by anchors and local parsers.

An Aho-Corasick automaton runs over a text once and reports its anchors: at
signs, plus signs, digits, link schemes and words that announce an identifier.
At each anchor the parser of its kind reads outwards to the boundaries of the
item and validates it.  Spans of one kind never overlap: an anchor inside a
stretch that its kind has already read is passed over.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

from pyspark.sql import DataFrame

from tideline.llm.tables import map_columns

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "account")

# Anchors of links, and of account numbers, keys and other identifiers.
SCHEMES = ("http://", "https://", "ftp://")
CUES = ("account", "acct", "iban", "passport", "ssn", "customer id", "member id", "token", "api key", "api_key",
        "secret", "password")

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+\Z")
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LINK = re.compile(r"[A-Za-z]+://[^\s<>\"']*[^\s<>\"'.,;:!?)\]]")
ANNOUNCED = r"(?:\s?(?:number|no\.?|nr\.?))?[\s:=#\"']{1,5}"
IDENTIFIER = re.compile(ANNOUNCED + r"([A-Za-z0-9][A-Za-z0-9-]{6,}[A-Za-z0-9])(?![A-Za-z0-9])", re.IGNORECASE)
GROUPED_IBAN = re.compile(ANNOUNCED + r"((?-i:[A-Z]{2}[0-9]{2}(?:[\x20\xA0][A-Z0-9]{4}){2,7}(?:[\x20\xA0][A-Z0-9]{1,3})?))(?![A-Za-z0-9])",
                          re.IGNORECASE)
LOWER = {c: c + 32 for c in range(65, 91)}
LOCAL_STEP = 256

Span = tuple[int, int]


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _read_email(text: str, at: int, free: int) -> tuple[Span | None, int]:
    host = MAIL_HOST.match(text, at)
    if not host:
        return None, free
    low = at
    while low > free:
        window = max(free, low - LOCAL_STEP)
        found = LOCAL_PART.search(text[window:low])
        if not found:
            break
        low = window + found.start()
        if found.start():
            break
    return ((low, host.end()), host.end()) if low < at else (None, free)


def _read(pattern: re.Pattern, valid: Callable[[str], bool]) -> Callable:
    def read(text: str, at: int, free: int) -> tuple[Span | None, int]:
        found = pattern.match(text, at)
        if not found:
            return None, free
        return (found.span() if valid(found.group()) else None), found.end()
    return read


def _read_ip(text: str, at: int, free: int) -> tuple[Span | None, int]:
    """An address can't start later in digits from whose first one none starts, so these are passed over."""
    found = IP.match(text, at)
    if not found:
        return None, DIGITS.match(text, at).end()
    return (found.span() if _is_ip(found.group()) else None), found.end()


def _is_ip(item: str) -> bool:
    numbers = [part.lstrip("0") for part in item.split(".")]
    return all(len(number) <= 3 and int(number or 0) <= 255 for number in numbers)


def _is_card(item: str) -> bool:
    digits = item.replace(" ", "").replace("-", "")
    return 16 <= len(digits) <= 19 and _luhn(digits)


def _is_phone(item: str) -> bool:
    return 8 <= sum(c.isdigit() for c in item) <= 15


def _is_account(item: str) -> bool:
    """At least four digits; what looks like an IBAN must pass its check digits."""
    if sum(c.isdigit() for c in item) < 4:
        return False
    if re.fullmatch(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", item):
        return int("".join(str(int(c, 36)) for c in item[4:] + item[:4])) % 97 == 1
    return True


def _grouped_iban(text: str, after: int) -> Span | None:
    """An IBAN in groups of four; capitals that follow it may look like groups, so the longest valid one counts."""
    found = GROUPED_IBAN.match(text, after)
    groups = re.split(r"[\x20\xA0]", found[1]) if found else []
    while len(groups) > 3:
        item = "".join(groups)
        if len(item) >= 15 and _is_account(item):
            return found.start(1), found.start(1) + len(item) + len(groups) - 1
        groups.pop()
    return None


def _read_account(text: str, after: int, free: int) -> tuple[Span | None, int]:
    grouped = _grouped_iban(text, after)
    if grouped and grouped[0] >= free:
        return grouped, grouped[1]
    found = IDENTIFIER.match(text, after)
    if not found or found.start(1) < free or not _is_account(found[1]):
        return None, free
    return found.span(1), found.end(1)


READERS = {"email": _read_email, "ip": _read_ip, "card": _read(CARD, _is_card),
           "phone": _read(PHONE, _is_phone), "url": _read(LINK, lambda item: True), "account": _read_account}


class PersonalDataFinder:
    """Holds the automaton; one per task."""

    def __init__(self) -> None:
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        anchors = {"@": (("email",), 0), "+": (("phone",), 0)}
        anchors |= {str(d): (("ip", "card"), 0) for d in range(10)}
        anchors |= {scheme: (("url",), len(scheme) - 1) for scheme in SCHEMES}
        for cue in CUES:
            anchors[cue] = (("account",), -1)
        for word, what in anchors.items():
            self.automaton.add_word(word, what)
        self.automaton.make_automaton()

    def spans(self, text: str) -> dict[str, list[Span]]:
        """Spans of each kind in code points, end exclusive, in order."""
        found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
        free = dict.fromkeys(KINDS, 0)
        for end, (kinds, back) in self.automaton.iter(text.translate(LOWER)):
            for kind in kinds:
                if end - back >= free[kind]:
                    span, free[kind] = READERS[kind](text, end - back, free[kind])
                    if span:
                        found[kind].append(span)
        return found


def describe(found: dict[str, list[Span]], kinds: tuple[str, ...]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind in kinds for start, end in found[kind])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_url, n_account.

    ``spans`` lists ``kind:start:end`` in code points, end exclusive, for mail
    addresses, IP addresses, card numbers, phone numbers, links and announced
    account identifiers, in that order; ``base_sha256`` is the hash of the
    same list for the first four kinds.  A null text counts as empty.
    """
    def scan(columns: dict[str, list]) -> dict[str, list]:
        finder = PersonalDataFinder()
        rows = [finder.spans(text or "") for text in columns["text"]]
        counts = {f"n_{kind}": [len(row[kind]) for row in rows] for kind in KINDS}
        digests = [hashlib.sha256(describe(row, BASE_KINDS).encode()).hexdigest() for row in rows]
        return {"doc_id": columns["doc_id"], **counts, "base_sha256": digests,
                "spans": [describe(row, KINDS) for row in rows]}

    return map_columns(docs.select("doc_id", "text"), scan,
                       "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, "
                       "n_url long, n_account long")


def redact(docs: DataFrame) -> DataFrame:
    """The documents' ids and texts with every span replaced by its kind in brackets."""
    def scan(columns: dict[str, list]) -> dict[str, list]:
        finder, texts = PersonalDataFinder(), []
        for text in columns["text"]:
            pieces, at = [], 0
            for start, end, kind in sorted((s, -e, k) for k, v in finder.spans(text or "").items() for s, e in v):
                if start >= at:
                    pieces += [text[at:start], f"[{kind}]"]
                    at = -end
            texts.append(None if text is None else "".join(pieces) + text[at:])
        return {"doc_id": columns["doc_id"], "text": texts}

    return map_columns(docs.select("doc_id", "text"), scan, "doc_id long, text string")
