"""Validate the structure, chromosomes and rows of binary bigBed, bigWig and bigInteract files."""

from dataclasses import replace

from pyspark.sql import DataFrame

from strandgate.functions.sql import exprs
from strandgate.operators import intervals
from strandgate.operators.intervals import IntervalConfig
from strandgate.runtime import materialize, scratch_table
from strandgate.scaling.joins import Lookup, union_all
from strandgate.scaling.ordering import with_running_totals
from strandgate.sources.filesets import StagedFiles
from strandgate.sources.tracks import decode_blocks

_ARGUMENT_COLUMNS = (
    "file_id",
    "file_path",
    "file_format",
    "file_format_type",
    "assembly",
)
_IS_FINITE = "abs(signals[index]) < double('infinity')"
_SIGNAL_TEXT = "nvl(string(signal_value), 'not finite')"


class Tracks:
    """Track data decoded once from ``track_parts`` output that includes a file_id.

    ``unreadable`` holds the ``reason`` for each file that has a corrupt container or block, or a
    record on a chromosome missing from the file's chromosome list.
    """

    def __init__(self, parts: DataFrame):
        parts = scratch_table(parts, "part")
        self.files = parts.where("part = 'file'")
        self.chroms = parts.where("part = 'chrom'")
        self._blocks = scratch_table(decode_blocks(parts.where("part = 'block'")))
        chrom_names = self.chroms.groupBy("file_id", "chrom_id").agg(
            *exprs("min(chrom) AS chrom")
        )
        self._names = Lookup.computed(chrom_names, "file_id", "chrom_id")
        chrom_id_expr = "explode(array_distinct(chrom_ids)) AS chrom_id"
        referenced_chroms = self._blocks.selectExpr(
            "file_id", "block_no", chrom_id_expr
        )
        unlisted_chroms = self._names.join(referenced_chroms, "block_no", "anti")
        errors = union_all(
            self.files.select("file_id", "problem"),
            self._blocks.select("file_id", "problem"),
            unlisted_chroms.selectExpr(
                "file_id", "'one of its chromosomes is not listed' AS problem"
            ),
        ).where("problem IS NOT NULL")
        reasons = errors.groupBy("file_id").agg(*exprs("min(problem) AS reason"))
        self.unreadable = materialize(reasons)

    def row_counts(self) -> DataFrame:
        """Return the file_id and number of ``rows`` for each valid block."""
        return self._blocks.selectExpr("file_id", "array_size(chrom_ids) AS rows")

    def rows(self) -> DataFrame:
        """Return the raw records of readable files, numbered from 1 in file order.

        ``extra_fields`` holds the remaining text of a bigBed record, split on tabs.
        ``signal_value`` is the value of a bigWig item, or null if it is not finite.
        """
        readable_blocks = Lookup(self.unreadable, "file_id").join(
            self._blocks, "block_no", "anti"
        )
        records = (
            with_running_totals(
                readable_blocks,
                "file_id",
                "block_no",
                {"rows_so_far": "size(chrom_ids)"},
            )
            .selectExpr("*", "posexplode(chrom_ids) AS (index, chrom_id)")
            .selectExpr(
                "file_id",
                "rows_so_far - size(chrom_ids) + index + 1 AS row_no",
                "chrom_id",
                "starts[index] AS chrom_start",
                "ends[index] AS chrom_end",
                r"nvl(split(nullif(rests[index], ''), '\t'), array()) AS extra_fields",
                f"IF({_IS_FINITE}, signals[index], NULL) AS signal_value",
            )
        )
        records_with_chrom = self._names.join(records, "row_no")
        return records_with_chrom.select(
            ["chrom" if name == "chrom_id" else name for name in records.columns]
        )


def find_errors(
    tracks: Tracks, chrom_sizes: DataFrame, config: IntervalConfig = IntervalConfig()
) -> DataFrame:
    """Return all track errors as file_id, chrom, row_no, field_number and error_type.

    Files with invalid arguments or a 'structure' error are not checked further. In the others,
    each listed chromosome must match the assembly and each row must pass the interval file rules.
    """
    files = tracks.files.select(*_ARGUMENT_COLUMNS).join(
        tracks.unreadable, "file_id", "left"
    )
    file_errors_expr = f"""array_compact(array(IF({config.has_assembly}, NULL, 'assembly'),
        IF({config.has_layout}, NULL, 'format_type'), nvl2(reason, 'structure', NULL)))"""
    files = Lookup.computed(
        files.selectExpr("*", f"{file_errors_expr} AS own_faults"), "file_id"
    )
    valid_files = files.derived(
        files.table.where("size(own_faults) = 0").select(*_ARGUMENT_COLUMNS)
    )
    error_type_expr = "nvl2(chrom_size, 'chrom_size', 'unknown_chrom') AS error_type"
    chrom_errors = (
        Lookup(chrom_sizes, "assembly", "chrom")
        .join(valid_files.join(tracks.chroms, "chrom_id", "semi"), "file_id", "left")
        .where("NOT declared_size <=> chrom_size")
        .selectExpr("file_id", "chrom", error_type_expr)
    )
    cells_expr = f"""concat(array(chrom, string(chrom_start), string(chrom_end)),
        IF(file_format = 'bigWig', array({_SIGNAL_TEXT}), extra_fields)) AS cells"""
    rows = valid_files.join(tracks.rows(), "row_no").selectExpr(
        *_ARGUMENT_COLUMNS, "row_no AS line_no", cells_expr
    )
    return union_all(
        intervals.find_cell_errors(rows, chrom_sizes, config),
        files.table.selectExpr("file_id", "explode(own_faults) AS error_type"),
        chrom_errors,
    ).selectExpr("file_id", "chrom", "line_no AS row_no", "field_number", "error_type")


def check_files(
    tracks: Tracks, chrom_sizes: DataFrame, config: IntervalConfig = IntervalConfig()
) -> DataFrame:
    """Return a validation result per track. Each needs a file_id, file_path and declared layout.

    error_type is the first that applies: an argument error; 'structure' for an unreadable file;
    'chrom_size' if a listed chromosome does not match the assembly; or the first row error under
    the interval file rules. Records are split on tabs only, so a field may be empty or contain
    spaces.
    """
    track_types = tracks.files.selectExpr(
        "file_id", "file_format = 'bigWig' AS is_signal"
    )
    lines = (
        Lookup(track_types, "file_id")
        .join(tracks.rows(), "row_no")
        .selectExpr(
            "file_id",
            "row_no AS line_no",
            rf"""concat_ws('\t', chrom, string(chrom_start), string(chrom_end), extra_fields,
            IF(is_signal, {_SIGNAL_TEXT}, NULL)) AS line_text""",
        )
    )
    tab_layouts = {
        key: replace(layout, tabs_only=True) for key, layout in config.layouts.items()
    }
    interval_results = intervals.check_files(
        StagedFiles(tracks.files.select(*_ARGUMENT_COLUMNS), lines),
        chrom_sizes,
        IntervalConfig(config.assemblies, tab_layouts),
    )
    chrom_mismatches = (
        Lookup(chrom_sizes, "assembly", "chrom")
        .join(tracks.chroms, "file_id", "left")
        .where("NOT declared_size <=> chrom_size")
        .selectExpr(
            "file_id",
            "concat(assembly, ' has no ', chrom, ' of length ', declared_size) AS foreign",
        )
    )
    container_results = (
        union_all(tracks.unreadable, tracks.row_counts(), chrom_mismatches)
        .groupBy("file_id")
        .agg(
            *exprs(
                "min(reason) AS reason", "min(foreign) AS foreign", "sum(rows) AS rows"
            )
        )
    )
    first_error_expr = """CASE
        WHEN error_type IN ('assembly', 'format_type') THEN array(error_type, message)
        WHEN reason IS NOT NULL THEN array('structure', reason)
        WHEN foreign IS NOT NULL THEN array('chrom_size', foreign)
        ELSE array(error_type, message)
    END"""
    return (
        interval_results.join(container_results, "file_id", "left")
        .selectExpr("*", f"{first_error_expr} AS first")
        .selectExpr(
            "file_id",
            "first[0] IS NULL AS valid",
            "first[0] AS error_type",
            "IF(reason IS NULL, nvl(rows, 0), NULL) AS row_count",
            "first[1] AS message",
        )
    )
