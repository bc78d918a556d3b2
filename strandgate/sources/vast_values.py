"""Compact placeholders that replace oversized cells in type and range checks.

Only numbers and JSON arrays can be this long and still parse as a typed value. Placeholders are
padded so that they cannot collide with an enum, boolean or missing-value literal.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator

from strandgate.functions.cells import JSON_SCALAR, JSON_STRING_BODY

OVERSIZED_VALUE_SCHEMA = "STRUCT<identity: STRING, length: BIGINT, items: BIGINT>"
# Shorter cells are always kept as they are.
MIN_OVERSIZED_LENGTH = 1024

_PREVIEW_LENGTH = 64
# Rounding to a double depends only on this many digits and whether any later digit is nonzero.
_MAX_SIGNIFICANT_DIGITS = 800
_NUMBER_SHAPE = re.compile(r"([+-]?)(?=\.?0)(0?)\.?(0?)(?:[eE]([+-]?)(0))?")
_DIGIT_RUN_OR_CHAR = re.compile(r"([0-9]+)|.", re.DOTALL)

_WHITESPACE = r"[ \t\r\n]*+"
_TOKEN = re.compile(rf"{_WHITESPACE}([\[\]{{}},:]|{JSON_SCALAR}(?=[ \t\r\n,:\]}}]))")
_OPEN_STRING = re.compile(rf'("{JSON_STRING_BODY})("|\\(?:u[0-9a-fA-F]{{0,3}})?|)')
_STRING_PREVIEW = re.compile(rf"(?:[^\\]|\\u....|\\.){{0,{MIN_OVERSIZED_LENGTH}}}")
# Valid next tokens for each JSON parser state; 's' is a string and 'v' is any other scalar.
_ALLOWED_NEXT_TOKENS = {
    "start": "[",
    "[": "sv[{]",
    "{": "s}",
    "key": ":",
    "value": ",]}",
    "end": "",
}
_ALLOWED_NEXT_TOKENS |= {":": "sv[{", "[,": "sv[{", "{,": "s"}


def summarize_oversized_value(fragments: Iterable[str]) -> Iterator[dict]:
    """Yield any JSON array items in batches with an ``items_before`` offset, then the placeholder."""
    md5 = hashlib.md5(usedforsecurity=False)
    number_scanner = _NumberScanner()
    array_scanner = _JsonArrayScanner()
    prefix, length = "", 0
    for fragment in fragments:
        md5.update(fragment.encode())
        prefix = prefix + fragment[: _PREVIEW_LENGTH - len(prefix)]
        length = length + len(fragment)
        number_scanner.feed(fragment)
        if items := array_scanner.feed(fragment):
            yield {
                "cell": f"[{','.join(items)}]",
                "items_before": array_scanner.count - len(items),
            }
    preview = format_preview(prefix, length, md5.hexdigest())
    array_placeholder = (
        f"[{' ' * MIN_OVERSIZED_LENGTH}]" if array_scanner.is_complete else None
    )
    # Cells never contain a line feed, so this identity cannot collide with a real cell value.
    summary = {
        "identity": f"{preview}\n",
        "length": length,
        "items": array_scanner.count,
    }
    yield {
        "cell": number_scanner.stand_in() or array_placeholder or preview,
        "vast": summary,
    }


def format_preview(prefix: str, length: int, digest: str) -> str:
    """Format an oversized value for display in messages."""
    return f"{prefix[:_PREVIEW_LENGTH]}… ({length} characters, MD5 {digest})"


class _DigitRun:
    """Tracks a digit run's length, leading zero count and first significant digits."""

    def __init__(self):
        self.length, self.zeros, self.first = 0, 0, ""

    def feed(self, digits: str) -> None:
        self.length += len(digits)
        if not self.first:
            digits = digits.lstrip("0")
            self.zeros = self.length - len(digits)
        self.first = _truncate_digits(self.first + digits)


def _truncate_digits(digits: str) -> str:
    significant = digits[:_MAX_SIGNIFICANT_DIGITS]
    remainder = digits[_MAX_SIGNIFICANT_DIGITS:]
    return significant + (remainder and ("1" if remainder.strip("0") else "0"))


class _NumberScanner:
    """Incrementally parses text into digit runs and a shape (the text with each run replaced by 0)."""

    def __init__(self):
        self._shape, self._runs = "", []

    def feed(self, text: str) -> None:
        for match in _DIGIT_RUN_OR_CHAR.finditer(text):
            if len(self._shape) > len("+0.0e+0"):
                return
            if not match[1]:
                self._shape += match[0]
                continue
            if not self._shape.endswith("0"):
                self._shape += "0"
                self._runs.append(_DigitRun())
            self._runs[-1].feed(match[1])

    def stand_in(self) -> str | None:
        if not (shape_match := _NUMBER_SHAPE.fullmatch(self._shape)):
            return None
        runs = iter(self._runs)
        padded_prefix = shape_match[1] + "0" * MIN_OVERSIZED_LENGTH
        integer, fraction, exponent = (
            next(runs) if shape_match[group] else _DigitRun() for group in (2, 3, 5)
        )
        if self._shape.lstrip("+-") == "0":
            return padded_prefix + integer.first
        exponent_value = int(f"{shape_match[4] or ''}0{exponent.first[:30]}")
        if not integer.first:
            return f"{padded_prefix}.{fraction.first}e{exponent_value - fraction.zeros}"
        digits = (
            integer.first
            + "0" * min(fraction.zeros, _MAX_SIGNIFICANT_DIGITS)
            + fraction.first
        )
        return f"{padded_prefix}.{_truncate_digits(digits)}e{exponent_value + integer.length - integer.zeros}"


class _JsonArrayScanner:
    """Incrementally validates a JSON array, buffering only open brackets and the partial token."""

    def __init__(self):
        self.count = 0
        self._after = "start"
        self._open = []
        self._unfinished = ""

    @property
    def is_complete(self) -> bool:
        return self._after == "end" and not self._unfinished

    def feed(self, text: str) -> list[str]:
        """Return the top-level items parsed from ``text``; nested arrays and objects become ``[]``."""
        if not self._after:
            return []
        text = self._unfinished + text
        offset = 0
        items = []
        while self._after and (match := _TOKEN.match(text, offset)):
            offset, token = match.end(), match[1]
            if len(self._open) == 1 and token not in ",:]}":
                items.append("[]" if token in "[{" else token)
            token_type = "s" if token[0] == '"' else token if token in "[]{},:" else "v"
            self._after = self._take(token_type)
        self._unfinished = _truncate_token(text[offset:].lstrip(" \t\r\n"))
        if len(self._unfinished) > 8 * MIN_OVERSIZED_LENGTH:
            self._after = None
        self.count += len(items)
        return items

    def _take(self, token_type: str) -> str | None:
        if token_type not in _ALLOWED_NEXT_TOKENS[self._after]:
            return None
        if token_type in "sv":
            return "key" if self._after.startswith("{") else "value"
        if token_type in "]}":
            brackets_match = self._open.pop() + token_type in ("[]", "{}")
            return ("value" if self._open else "end") if brackets_match else None
        if token_type in "[{":
            self._open.append(token_type)
        return self._open[-1] + token_type if token_type == "," else token_type


def _truncate_token(token: str) -> str:
    """Truncate a partial token's long string body or digit runs without changing its validity."""
    if string_match := _OPEN_STRING.fullmatch(token):
        return _STRING_PREVIEW.match(string_match[1])[0] + string_match[2]
    return re.sub(rf"([0-9]{{{_PREVIEW_LENGTH}}})[0-9]+", r"\1", token)
