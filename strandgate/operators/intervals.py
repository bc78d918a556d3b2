"""Validate the layout, field types and chromosome bounds of genomic interval files.

Each layout becomes a set of (field_number, error_type) rules attached to the file's
lines, so a single expression validates all layouts in one pass.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame

from strandgate import formats
from strandgate.formats import IntervalLayout
from strandgate.functions.cells import as_uint, is_number
from strandgate.functions.sql import any_of, array_of, exprs, literal, eval_once, is_in
from strandgate.functions.text import format_nullable, strip_trailing_cr
from strandgate.scaling.joins import Lookup, union_all
from strandgate.sources.filesets import FileSet
from strandgate.sources.long_lines import LINE_KEY, LongLines

ChromSizes = DataFrame | Lookup

FIELD_ERRORS = ("uint", "order", "score", "strand", "number")
BOUNDS_ERRORS = ("unknown_chrom", "beyond_end")
ALL_ERRORS = ("field_count", *FIELD_ERRORS, *BOUNDS_ERRORS)

# Rules for the standard BED fields: chrom, start, end, score, strand, thickStart,
# thickEnd and blockCount.
_STANDARD_RULES = (
    (1, "unknown_chrom"),
    (2, "uint"),
    (3, "beyond_end"),
    (3, "order"),
    (3, "uint"),
    (5, "score"),
    (6, "strand"),
    (7, "uint"),
    (8, "uint"),
    (10, "uint"),
)

# Maximum number of characters of a chunked line to show in an error message.
_MAX_DISPLAY_CHARS = 200

_CELL = "get(cells, rule.field_number - 1)"
_REASON = f"""CASE rule.error_type
    WHEN 'field_count' THEN concat(cell_count, ' fields do not fit the layout')
    WHEN 'unknown_chrom' THEN concat('chrom ', chrom, ' not found')
    WHEN 'beyond_end' THEN concat('bed->chromEnd[', chrom_end, '] > chromSize[', chrom_size, ']')
    WHEN 'order' THEN concat('end ', chrom_end, ' does not exceed start ', chrom_start)
    ELSE concat('field ', rule.field_number, ' is not a valid ', rule.error_type, ': ', {_CELL})
END"""


def _matches_format_and_type(file_format: str, format_type: str | None) -> str:
    return f"(file_format_type <=> {literal(format_type)} AND file_format = {literal(file_format)})"


def _get_layout_rules(layout: IntervalLayout) -> set[tuple[int, str]]:
    return {
        *(rule for rule in _STANDARD_RULES if rule[0] <= layout.standard),
        *((field, "number") for field in layout.numbers),
        *((field, "uint") for field in layout.uints),
    }


class IntervalConfig:
    """The assemblies and layouts a file may declare, defaulting to those the archive accepts.

    ``rules`` lists the rules of all layouts in reporting order. Subsets are encoded as bitmasks.
    """

    def __init__(
        self,
        assemblies: Sequence[str] = formats.ASSEMBLIES,
        layouts: Mapping[
            tuple[str, str | None], IntervalLayout
        ] = formats.INTERVAL_LAYOUTS,
    ):
        self.assemblies = assemblies
        self.layouts = layouts
        self.has_assembly = f"({is_in('assembly', assemblies)} IS TRUE)"
        self.has_layout = any_of(
            _matches_format_and_type(*format_key) for format_key in layouts
        )
        self.rules = sorted(set().union(*map(_get_layout_rules, layouts.values())))
        if len(self.rules) > 62:
            raise ValueError(
                "all layouts together may have at most 62 different field rules"
            )


_DEFAULT_CONFIG = IntervalConfig()
HAS_LAYOUT = _DEFAULT_CONFIG.has_layout


def _violation_predicate(field: int, error_type: str) -> str:
    cell = f"get(cells, {field - 1})"
    uint_expr = {2: "chrom_start", 3: "chrom_end"}.get(field, as_uint(cell))
    return {
        "unknown_chrom": "chrom_size IS NULL",
        "beyond_end": "chrom_end > chrom_size",
        "order": "chrom_end <= chrom_start",
        "uint": f"{uint_expr} IS NULL",
        "score": f"({uint_expr} <= 1000) IS NOT TRUE",
        "strand": f"{cell} NOT IN ('+', '-', '.')",
        "number": f"NOT {is_number(cell)}",
    }[error_type]


def _layout_struct(layout: IntervalLayout, rules: list[tuple[int, str]]) -> str:
    return f"""named_struct(
        'tabs_only', {layout.tabs_only},
        'standard', {layout.standard},
        'fields', {layout.standard + (layout.extra or 0)},
        'open_ended', {layout.extra is None},
        'signal_field', int({literal(min(layout.numbers, default=None))}),
        'rules', {sum(1 << rules.index(rule) for rule in _get_layout_rules(layout))}L)"""


def _declared_layout_expr(accepted: IntervalConfig) -> str:
    when_clauses = " ".join(
        f"WHEN {_matches_format_and_type(*format_key)} THEN {_layout_struct(layout, accepted.rules)}"
        for format_key, layout in accepted.layouts.items()
    )
    return f"CASE {when_clauses} END AS layout"


def _split_data_lines(
    files: FileSet, accepted: IntervalConfig = _DEFAULT_CONFIG
) -> DataFrame:
    """Split the data lines of files with an allowed layout into cells, regardless of assembly."""
    cells_expr = r"""IF(layout.tabs_only, split(text, '\t'),
        array_remove(split(replace(text, ' ', '\t'), '\t'), ''))"""
    files = files.where(accepted.has_layout)
    file_columns = ("assembly", _declared_layout_expr(accepted))
    lines = (
        files.lines(*file_columns)
        .selectExpr("*", f"{eval_once(strip_trailing_cr('line_text'))} AS text")
        .where(r"NOT startswith(text, '#') AND trim(LEADING ' \t' FROM text) <> ''")
        .selectExpr("*", f"{eval_once(cells_expr)} AS cells")
        .selectExpr("*", "size(cells) AS cell_count")
    )
    if (chunks := files.pieces(*file_columns)) is not None:
        lines = union_all(lines, _parse_long_lines(chunks, max(accepted.rules)[0]))
    return _with_coordinates(lines)


def _with_coordinates(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "*",
        """cell_count = layout.fields
            OR (layout.open_ended AND cell_count > layout.fields) AS count_ok""",
        "get(cells, 0) AS chrom",
        f"{as_uint('get(cells, 1)')} AS chrom_start",
        f"{as_uint('get(cells, 2)')} AS chrom_end",
    )


def _parse_long_lines(chunks: DataFrame, max_fields: int) -> DataFrame:
    """Parse long data lines, keeping only the cells rules may read and a truncated line_text."""
    dialect = "IF(layout.tabs_only, 'tabs', 'blanks') AS dialect"
    chunks = chunks.where("line_start <> '#'").selectExpr("*", dialect)
    line_summaries = chunks.groupBy(*LINE_KEY, "assembly", "layout").agg(
        *exprs(
            r"any(trim(LEADING ' \t' FROM text) <> '') AS is_filled",
            f"concat(min_by(left(text, {_MAX_DISPLAY_CHARS}), chars_before), '…') AS line_text",
        )
    )
    return line_summaries.where("is_filled").join(
        LongLines(chunks).heads(max_fields), list(LINE_KEY)
    )


def rows(files: FileSet) -> DataFrame:
    """Return each data line's cells and whether the cell count matches the file's layout."""
    parsed_lines = _split_data_lines(files.where(_DEFAULT_CONFIG.has_assembly))
    return parsed_lines.select("file_id", "line_no", "cells", "count_ok")


def build_chrom_size_lookup(chrom_sizes: ChromSizes) -> Lookup:
    """Return chromosome sizes as a lookup that can be reused across checks."""
    is_lookup = isinstance(chrom_sizes, Lookup)
    return chrom_sizes if is_lookup else Lookup(chrom_sizes, "assembly", "chrom")


def validate_rows(
    files: FileSet,
    chrom_sizes: ChromSizes | None,
    error_types: Collection[str] = ALL_ERRORS,
    accepted: IntervalConfig = _DEFAULT_CONFIG,
) -> DataFrame:
    """Return each data line with its rule violations in ``faults``, ordered by field and type."""
    parsed_lines = _split_data_lines(files.where(accepted.has_assembly), accepted)
    return _apply_rules(parsed_lines, chrom_sizes, error_types, accepted)


def find_cell_errors(
    rows: DataFrame, chrom_sizes: ChromSizes, accepted: IntervalConfig
) -> DataFrame:
    """Return ``errors`` plus chrom for rows that already have ``cells`` and their file metadata."""
    with_layout = rows.selectExpr(
        "*", _declared_layout_expr(accepted), "size(cells) AS cell_count"
    )
    validated = _apply_rules(
        _with_coordinates(with_layout), chrom_sizes, ALL_ERRORS, accepted
    )
    return _explode_errors(validated, "chrom")


def _apply_rules(
    parsed_lines: DataFrame,
    chrom_sizes: ChromSizes | None,
    error_types: Collection[str],
    accepted: IntervalConfig,
) -> DataFrame:
    if chrom_sizes is not None:
        parsed_lines = build_chrom_size_lookup(chrom_sizes).join(
            parsed_lines, "file_id, line_no", "left"
        )
    if "field_count" not in error_types:
        parsed_lines = parsed_lines.where("count_ok")
    violation_bits = " | ".join(
        f"IF(layout.rules & {1 << bit} > 0 AND {_violation_predicate(*rule)}, {1 << bit}L, 0)"
        for bit, rule in enumerate(accepted.rules)
        if rule[1] in error_types
    )
    mask = f"IF(count_ok, {violation_bits}, {1 << len(accepted.rules)}L)"
    all_rules = [*accepted.rules, (None, "field_count")]
    rule_literals = ", ".join(
        f"({literal(field)}, '{error_type}')" for field, error_type in all_rules
    )
    rules_expr = f"CAST(array({rule_literals}) AS ARRAY<STRUCT<field_number: INT, error_type: STRING>>)"
    return parsed_lines.selectExpr("*", f"{eval_once(mask)} AS broken").selectExpr(
        "*",
        f"IF(broken = 0, array(), filter({rules_expr}, (_, bit) -> getbit(broken, bit) = 1)) AS faults",
    )


def _explode_errors(validated: DataFrame, *extra_columns: str) -> DataFrame:
    violations = validated.where("broken > 0").selectExpr(
        "*", "explode_outer(faults) AS rule"
    )
    return violations.selectExpr("file_id", "line_no", "rule.*", *extra_columns)


def find_field_errors(files: FileSet) -> DataFrame:
    """Return every invalid coordinate, score, strand and typed extra field with its raw value."""
    return _explode_errors(validate_rows(files, None, FIELD_ERRORS), f"{_CELL} AS cell")


def find_bounds_errors(files: FileSet, chrom_sizes: DataFrame) -> DataFrame:
    """Return intervals that are on an unknown chromosome or extend past the chromosome's end."""
    return _explode_errors(
        validate_rows(files, chrom_sizes, BOUNDS_ERRORS), f"{_REASON} AS message"
    )


def errors(files: FileSet, chrom_sizes: DataFrame) -> DataFrame:
    """Return one row per line and rule violation."""
    return _explode_errors(validate_rows(files, chrom_sizes))


def bad_lines(
    files: FileSet, chrom_sizes: ChromSizes, accepted: IntervalConfig = _DEFAULT_CONFIG
) -> DataFrame:
    """Return one row per invalid line, with its first violation and a human-readable reason."""
    return (
        validate_rows(files, chrom_sizes, accepted=accepted)
        .where("broken > 0")
        .selectExpr("*", "faults[0] AS rule")
        .selectExpr("file_id", "line_no", "rule.*", "line_text", f"{_REASON} AS reason")
    )


def check_files(
    files: FileSet, chrom_sizes: ChromSizes, accepted: IntervalConfig = _DEFAULT_CONFIG
) -> DataFrame:
    """Validate each interval file, reporting a metadata error or else its first invalid line."""
    files = files.where(is_in("file_format", formats.INTERVAL_FORMATS))
    has_assembly = accepted.has_assembly
    has_layout = accepted.has_layout
    errors_by_file = (
        bad_lines(files, chrom_sizes, accepted)
        .groupBy("file_id")
        .agg(
            *exprs(
                "min_by(struct(line_no, error_type, reason, line_text), line_no) AS first",
                "count(*) AS bad_lines",
            )
        )
    )
    return files.files.join(errors_by_file, "file_id", "left").selectExpr(
        "file_id",
        f"{has_assembly} AND {has_layout} AND first IS NULL AS valid",
        f"""CASE WHEN NOT {has_assembly} THEN 'assembly' WHEN NOT {has_layout} THEN 'format_type'
            ELSE first.error_type END AS error_type""",
        "first.line_no AS error_line",
        f"IF({has_assembly} AND {has_layout}, nvl(bad_lines, 0), NULL) AS bad_lines",
        f"""CASE
            WHEN NOT {has_assembly} THEN concat({format_nullable('assembly')},
                ' is not a valid assembly. Valid assemblies: ',
                {literal(str(list(accepted.assemblies)))})
            WHEN NOT {has_layout} THEN concat('file_format: ', file_format,
                ' file_format_type: ', {format_nullable('file_format_type')}, ' combination not allowed.')
            ELSE concat('Error [file=', file_path, ', line=', first.line_no, ']: ', first.reason,
                ' [', {strip_trailing_cr('first.line_text')}, ']')
        END AS message""",
    )


def parse_typed_rows(files: FileSet, chrom_sizes: DataFrame) -> DataFrame:
    """Parse each data line into a typed interval, with any ``reasons`` it cannot be loaded."""
    return validate_rows(files, chrom_sizes).selectExpr(
        "file_id",
        "line_no",
        "assembly",
        "chrom",
        "chrom_start",
        "chrom_end",
        "IF(layout.standard >= 4, get(cells, 3), NULL) AS interval_name",
        "IF(layout.standard >= 5, try_cast(get(cells, 4) AS INT), NULL) AS score",
        "IF(layout.standard >= 6, get(cells, 5), NULL) AS strand",
        "try_cast(get(cells, layout.signal_field - 1) AS DOUBLE) AS signal_value",
        "line_text",
        f"transform(faults, rule -> {_REASON}) AS reasons",
    )


def compute_assembly_fit(files: FileSet, chrom_sizes: DataFrame) -> DataFrame:
    """Count the intervals in each file that fall within the bounds of each known assembly.

    There are only a few assemblies, so their chromosome sizes are pivoted into a single lookup.
    This reads the lines once and avoids a cross join with the assemblies.
    """
    candidates = [
        row.assembly for row in chrom_sizes.select("assembly").distinct().collect()
    ]
    sizes = chrom_sizes.groupBy("chrom").pivot("assembly", candidates).max("chrom_size")
    sizes = sizes.toDF("chrom", *(f"size_{index}" for index in range(len(candidates))))
    in_bounds_counts = ", ".join(
        f"count_if(chrom_end <= {size_col})" for size_col in sizes.columns[1:]
    )
    counts = (
        Lookup.computed(sizes, "chrom")
        .join(
            _split_data_lines(files).where("count_ok AND chrom_end IS NOT NULL"),
            "file_id, line_no",
            "left",
        )
        .groupBy("file_id")
        .agg(
            *exprs(
                "count(*) AS intervals",
                f"CAST(array({in_bounds_counts}) AS ARRAY<BIGINT>) AS fitting",
            )
        )
    )
    return (
        files.files.where(HAS_LAYOUT)
        .join(counts, "file_id", "left")
        .selectExpr("*", f"posexplode({array_of(candidates)}) AS (index, candidate)")
        .selectExpr("*", "nvl(get(fitting, index), 0) AS fitting_count")
        .selectExpr(
            "file_id",
            "candidate",
            "nvl(intervals, 0) AS interval_count",
            "fitting_count",
            "candidate <=> assembly AS is_declared",
            "fitting_count > 0 AND fitting_count = array_max(fitting) AS is_best",
        )
    )
