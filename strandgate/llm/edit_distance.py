"""SQL expression builders for an edit-distance join: segment keys, sketches and banded distance."""

import string

from strandgate.functions.sql import let

# Segment sizes are rounded down to a multiple of this many characters.
_SEGMENT_STEP = 4

# Characters that make up most Latin-script text. Each maps to a different sketch class.
_COMMON_CHARS = " " + string.ascii_lowercase
_GRAY_CODES = f"array(0L, 1L, {1 + (1 << 32)}L, {1 << 32}L)"


def length_class(length: str, max_edits: int) -> str:
    """Build SQL for the size of a line's ``max_edits + 1`` segments, shared by similar lengths."""
    return f"int(({length}) DIV {_SEGMENT_STEP * (max_edits + 1)} * {_SEGMENT_STEP})"


def segment_keys(
    line: str, length: str, size: str, max_edits: int, probing: bool
) -> str:
    """Build a SQL array of join keys: segment hashes, or candidate substring hashes if ``probing``.

    This is the partition scheme of Pass-Join (Li, Deng, Wang and Feng, 2011). The first half of
    the segments is anchored at the start of the line and the other half at its end. If two lines
    are within ``max_edits``, at least one unedited segment has no more edits on either side than
    it has segments on that side, which bounds its shift relative to its anchor.
    """
    keys = []
    for segment in range(max_edits + 1):
        edge_distance = min(segment, max_edits - segment)
        start = (
            f"{edge_distance} * {size}"
            if edge_distance == segment
            else f"{length} - {edge_distance + 1} * {size}"
        )
        for shift in range(-edge_distance, edge_distance + 1) if probing else [0]:
            keys.append(
                f"xxhash64({segment}, substring({line}, {start} + {shift + 1}, {size}))"
            )
    return f"array({', '.join(keys)})"


def sketch(line: str) -> str:
    """Build SQL for a 64-bit sketch: Gray-coded counts, modulo four, of 32 character classes.

    Each class has one bit in each half, and adding or removing a character flips exactly one bit.
    Common characters are counted with ``replace``, so only the others need to be iterated over.
    A full stop is appended to every line because ``split`` returns one element for an empty string.
    """
    counts = (
        f"octet_length({line}) - octet_length(replace({line}, '{char}'))"
        for char in _COMMON_CHARS
    )
    common_bits = " | ".join(
        f"shiftleft({_GRAY_CODES}[({count}) & 3], {ord(char) & 31})"
        for char, count in zip(_COMMON_CHARS, counts)
    )
    other_chars = f"split(concat(regexp_replace({line}, '[ a-z]+', ''), '.'), '')"
    char_class = "(ascii(character) & 31)"
    bit_to_flip = (
        f"{char_class} + 32 * int(shiftright(s ^ shiftright(s, 32), {char_class}) & 1)"
    )
    return f"aggregate({other_chars}, {common_bits}, (s, character) -> s ^ shiftleft(1L, {bit_to_flip}))"


def may_be_within(
    left_sketch: str, right_sketch: str, length_diff: str, max_edits: int
) -> str:
    """Build a predicate that is false only if the sketches prove a distance above ``max_edits``."""
    return (
        f"bit_count({left_sketch} ^ {right_sketch}) <= {2 * max_edits} - {length_diff}"
    )


def banded_distance(left: str, right: str, max_edits: int) -> str:
    """Build SQL for the edit distance of two non-empty texts, or null if it exceeds ``max_edits``.

    The texts are encoded as UTF-32 for constant-time character access. Their common prefix and
    suffix are found by binary search and stripped.
    """
    if not 0 <= max_edits <= 30:
        raise ValueError("the band must fit into one 64-bit word")
    max_bytes = "least(length(whole_a), length(whole_b)) - 4"
    bindings = {
        "whole_a": f"encode({left}, 'UTF-32')",
        "whole_b": f"encode({right}, 'UTF-32')",
        "head": _common_byte_length("n + 1", max_bytes),
        "tail": _common_byte_length("-n - step", f"{max_bytes} - head"),
        **{
            side: f"substring(whole_{side}, head + 1, length(whole_{side}) - head - tail)"
            for side in "ab"
        },
    }
    distance = _myers_banded_distance(max_edits)
    for name, value in reversed(bindings.items()):
        distance = let(name, value, distance)
    return distance


def _common_byte_length(start: str, max_bytes: str) -> str:
    steps = ", ".join(str(4 << power) for power in reversed(range(24)))
    substrings_match = " = ".join(
        f"substring(whole_{side}, {start}, step)" for side in "ab"
    )
    next_length = f"IF(n + step <= {max_bytes} AND {substrings_match}, n + step, n)"
    return f"aggregate(array({steps}), 0, (n, step) -> {next_length})"


def _myers_banded_distance(max_edits: int) -> str:
    """Build SQL for Myers' bit-vector algorithm on the texts ``a`` and ``b``.

    Uses Hyyrö's diagonal form (2003), in which each bit represents one diagonal of the band.
    ``up`` and ``down`` are the positive and negative vertical deltas of a column of the dynamic
    programming matrix, and the distance is tracked along the diagonal of the last cell.
    """
    band_width = 2 * max_edits + 1
    band_mask = (1 << band_width) - 1
    match_mask = " | ".join(
        f"""IF(j >= {max_edits - bit} AND substring(b, 4 * j + 1, 4)
            = substring(a, 4 * (j + {bit - max_edits}) + 1, 4), {1 << bit}L, 0L)"""
        for bit in range(band_width)
    )
    length_diff = "int((length(a) - length(b)) DIV 4)"
    horizontal_positive = "(s.down | ~(level | s.up))"
    next_column = f"""named_struct(
        'up', ((level & s.up) | ~(shiftright(level, 1) | {horizontal_positive})) & {band_mask},
        'down', shiftright(level, 1) & {horizontal_positive},
        'edits', s.edits + 1 - int(shiftright(level, {max_edits} + {length_diff}) & 1))"""
    diagonal_zero = f"((((eq & s.up) + s.up) ^ s.up) | eq | s.down) & {band_mask}"
    first_column = f"""named_struct(
        'up', {band_mask >> max_edits << max_edits}L, 'down', 0L, 'edits', greatest({length_diff}, 0))"""
    return f"""aggregate(
        sequence(0, int(length(b) DIV 4) - 1),
        {first_column},
        (s, j) -> IF(s.edits > {max_edits}, s, {let('eq', match_mask, let('level', diagonal_zero, next_column))}),
        s -> IF(greatest(s.edits, abs({length_diff})) > {max_edits}, NULL, s.edits))"""
