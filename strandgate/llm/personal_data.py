"""Detect and mask personal data (PII) by expanding anchor matches.

A single Aho-Corasick pass finds every anchor in a text: at-signs, digits, URL schemes and keywords
that precede an identifier. A small parser for each kind then finds the boundaries around the anchor
and validates the candidate. Text without anchors is not scanned again.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from strandgate.llm.batches import add_text_columns, sanitize_utf8

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *BASE_KINDS,
    "ipv6",
    "login",
    "secret",
    "iban",
    "ssn",
    "account",
    "local_phone",
)

_RESULT_SCHEMA = (
    "spans ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>, masked STRING"
)

_DIGITS = frozenset(string.digits)
_EMAIL_LOCAL_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_IPV6_CHARACTERS = frozenset(string.hexdigits + ":")

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGIT_RUN = re.compile(r"[0-9]+")
_DOTTED_QUAD = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_INTERNATIONAL_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HEX_GROUPS = re.compile(r"[0-9A-Fa-f:]+")

# Separators allowed between a keyword and its value, as in "account no.: 123" or '"token": "abc"'.
_KEYWORD_SUFFIX = r"(?i:[ \t]?(?:number|no\.?|#))?[ \t]{0,3}[:=]?[ \t]{0,3}"
_ASSIGNMENT = r"""["']?[ \t]{0,8}[:=][ \t]{0,8}["']?"""


class Span(NamedTuple):
    """A PII match, with zero-based code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int


class _ParseResult(NamedTuple):
    """The range a parser consumed. The same parser never rescans it, valid or not."""

    start: int
    end: int
    valid: bool


# A parser takes the text, the start and end of an anchor, and the end of its own previous result.
_Parser = Callable[[str, int, int, int], _ParseResult | None]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add the PII ``spans`` in ``text``, and a ``masked`` text that replaces each with its kind.

    Within a base kind, spans are the leftmost non-overlapping matches, and a candidate that fails
    validation is dropped entirely. Spans of different kinds may overlap; they are ordered by
    start, then as in ``KINDS``, and share the mask of the first.

    Null text is treated as empty. Rows are processed independently, duplicates included, and
    existing output columns are overwritten. Texts of any length are scanned in full, and empty
    input gives empty output. There is no shuffle.
    """

    def scan_batch(texts: pa.Array) -> list[list]:
        scanner = Scanner()
        originals = texts.to_pylist()
        spans = list(map(scanner.spans, originals, pc.ascii_lower(texts).to_pylist()))
        return [spans, list(map(mask, originals, spans))]

    return add_text_columns(docs, sanitize_utf8("text"), scan_batch, _RESULT_SCHEMA)


class Scanner:
    """An Aho-Corasick automaton that maps each anchor to the parsers it triggers."""

    def __init__(self):
        self._rules = list(_rules())
        self._automaton = ahocorasick.Automaton()
        for rule_id, (_, anchors, _) in enumerate(self._rules):
            for anchor in anchors:
                _, rule_ids = self._automaton.get(anchor, (0, ()))
                self._automaton.add_word(anchor, (len(anchor), (*rule_ids, rule_id)))
        self._automaton.make_automaton()

    def spans(self, text: str, lower_text: str) -> list[Span]:
        """Return the PII spans in ``text``; ``lower_text`` is its ASCII-lowercased copy."""
        cursors = [0] * len(self._rules)
        matches = set()
        for last, (length, rule_ids) in self._automaton.iter(lower_text):
            start = last + 1 - length
            for rule_id in rule_ids:
                if start < cursors[rule_id]:
                    continue
                kind, _, parse = self._rules[rule_id]
                if parsed := parse(text, start, last + 1, cursors[rule_id]):
                    cursors[rule_id] = parsed.end
                    if parsed.valid:
                        matches.add(Span(kind, parsed.start, parsed.end))
        return sorted(
            matches, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
        )


def mask(text: str, spans: list[Span]) -> str:
    """Replace each group of overlapping spans with a placeholder such as ``[EMAIL]``."""
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _rules() -> Iterator[tuple[str, list[str], _Parser]]:
    """Yield each detection rule as (kind, lowercase anchors, parser)."""
    digits = string.digits
    yield "email", ["@"], _parse_email
    yield "ip", [f"{left}.{right}" for left in digits for right in digits], _parse_ipv4
    yield "card", list(digits), _parse_card
    yield "phone", [f"+{digit}" for digit in digits], _parse_phone
    yield "ipv6", [f":{digit}" for digit in digits + "abcdef"], _parse_ipv6
    yield "login", ["://"], _make_keyword_parser(
        r"([^\s/:@]{1,128}:[^\s/@]{1,256})@", whole_word=False
    )
    yield (
        "secret",
        [
            "token",
            "secret",
            "password",
            "passwd",
            "apikey",
            "api_key",
            "api-key",
            "access_key",
        ],
        _make_keyword_parser(
            _ASSIGNMENT + r"""([^\s"',;]{8,}+)""", _is_not_plain_word, whole_word=False
        ),
    )
    yield "secret", ["bearer"], _make_keyword_parser(
        r" ([A-Za-z0-9._~+/=-]{20,}+)", _is_not_plain_word
    )
    yield "secret", ["akia", "asia"], _make_prefix_parser(
        r"A[KS]IA[A-Z0-9]{16}(?![A-Za-z0-9])"
    )
    yield "secret", ["ghp_", "xoxb-", "sk_live_"], _make_prefix_parser(
        r"[a-z]+[_-][A-Za-z0-9_-]{20,}+"
    )
    yield "iban", ["iban"], _parse_iban
    yield "ssn", ["ssn", "social security"], _make_keyword_parser(
        _KEYWORD_SUFFIX
        + r"((?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4})(?![0-9])"
    )
    yield "account", ["account", "acct"], _make_keyword_parser(
        _KEYWORD_SUFFIX + r"([0-9](?:-?[0-9]){7,}+)"
    )
    yield "local_phone", [
        "tel",
        "telephone",
        "phone",
        "fax",
        "mobile",
    ], _make_keyword_parser(
        r"\.?" + _KEYWORD_SUFFIX + r"(\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,14})(?![0-9])"
    )


def _find_run_start(
    text: str, position: int, floor: int, characters: frozenset[str]
) -> int:
    while position > floor and text[position - 1] in characters:
        position -= 1
    return position


def _parse_email(text: str, at: int, after: int, floor: int) -> _ParseResult | None:
    start = _find_run_start(text, at, floor, _EMAIL_LOCAL_CHARACTERS)
    domain = _DOMAIN.match(text, after)
    return _ParseResult(start, domain.end(), True) if domain and start < at else None


def _parse_ipv4(text: str, anchor: int, _: int, floor: int) -> _ParseResult:
    start = _find_run_start(text, anchor, floor, _DIGITS)
    address = _DOTTED_QUAD.match(text, start)
    if not address:
        return _ParseResult(start, _DIGIT_RUN.match(text, start).end(), False)
    parts = [part.lstrip("0") for part in address[0].split(".")]
    return _ParseResult(
        start, address.end(), all((len(part), part) <= (3, "255") for part in parts)
    )


def _parse_card(text: str, start: int, *_: int) -> _ParseResult:
    groups = _DIGIT_GROUPS.match(text, start)
    digits = groups[0].replace(" ", "").replace("-", "")
    return _ParseResult(
        start, groups.end(), 14 <= len(digits) <= 19 and _passes_luhn(digits)
    )


def _parse_phone(text: str, start: int, *_: int) -> _ParseResult | None:
    number = _INTERNATIONAL_PHONE.match(text, start)
    return number and _ParseResult(
        start, number.end(), 10 <= sum(map(str.isdigit, number[0])) <= 15
    )


def _parse_ipv6(text: str, anchor: int, _: int, floor: int) -> _ParseResult:
    start = _find_run_start(text, anchor, floor, _IPV6_CHARACTERS)
    end = _HEX_GROUPS.match(text, start).end()
    try:
        ipaddress.IPv6Address(text[start:end])
    except ValueError:
        return _ParseResult(start, end, False)
    num_groups = sum(map(bool, text[start:end].split(":")))
    has_word_boundaries = (
        _is_word_start(text, start) and not text[end : end + 1].isalnum()
    )
    return _ParseResult(start, end, num_groups >= 3 and has_word_boundaries)


_IBAN = re.compile(_KEYWORD_SUFFIX + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")


def _parse_iban(text: str, _: int, after: int, __: int) -> _ParseResult | None:
    """Parse the longest sequence of whole groups after the keyword with a valid mod-97 checksum."""
    match = _IBAN.match(text, after)
    groups = match[1].split(" ") if match else []
    while len(iban := "".join(groups)) >= 15:
        if int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1:
            return _ParseResult(
                match.start(1), match.start(1) + len(" ".join(groups)), True
            )
        groups.pop()
    return None


def _make_keyword_parser(
    pattern: str, validator: Callable[[str], bool] = bool, whole_word: bool = True
) -> _Parser:
    """Build a parser for the value (the pattern's capture group) directly after a keyword."""
    regex = re.compile(pattern)

    def parse(text: str, keyword_start: int, after: int, _: int) -> _ParseResult | None:
        if whole_word and not _is_word_start(text, keyword_start):
            return None
        match = regex.match(text, after)
        return match and _ParseResult(*match.span(1), validator(match[1]))

    return parse


def _make_prefix_parser(pattern: str) -> _Parser:
    """Build a parser for a key whose prefix is the anchor."""
    regex = re.compile(pattern)

    def parse(text: str, start: int, *_: int) -> _ParseResult | None:
        match = regex.match(text, start) if _is_word_start(text, start) else None
        return match and _ParseResult(start, match.end(), True)

    return parse


def _is_word_start(text: str, position: int) -> bool:
    return position == 0 or not text[position - 1].isalnum()


def _is_not_plain_word(value: str) -> bool:
    return not value.rstrip(".!?").isalpha()


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
