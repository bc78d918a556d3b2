"""Parse sequencing-spec documents and validate their version, region lengths and barcode lists."""

from functools import cached_property

from pyspark.sql import DataFrame

from strandgate import formats
from strandgate.functions.sql import case_when, exprs
from strandgate.functions.text import base_name, format_nullable
from strandgate.runtime import (
    get_max_value_bytes,
    materialize,
    materialize_with_metrics,
)
from strandgate.scaling.joins import Lookup, union_all
from strandgate.sources.filesets import FileSet, PartitionedFiles
from strandgate.sources.spec_documents import COUNT_OVERFLOW, read_specs, expand_aliases

REQUIRED_VERSION = "0.3.0"
WRONG_VERSION = "The seqspec file version is "

# The check name and object type reported to catalog clients for each rule.
_REPORT_LABELS = {
    "sequence_length": "array('check_sequence_lengths', 'region')",
    "onlist_exists": "array('check_onlist_files_exist', 'onlist')",
}
# Size estimate per error, with headroom for the row's other values and for JSON escaping.
_ERROR_BYTES = "4 * (octet_length(message) + 100)"


class Specs:
    """The spec documents in a file set, parsed once.

    ``written`` holds each region once, with its occurrence count in ``times``, which is enough to
    validate a document. ``regions``, ``reads`` and ``modalities`` have one row per occurrence,
    where ``path`` holds the dot-separated, 1-based list positions from the root.
    """

    def __init__(self, files: FileSet):
        files = files.where(f"content_type = '{formats.SPEC_CONTENT_TYPE}'")
        onlist_flag = "nvl(validate_onlist_files, true) AS validate_onlist_files"
        texts = files.lines(onlist_flag).selectExpr(
            "*", "line_text AS written", "0L AS chars_before", "true AS is_last"
        )
        if (chunks := files.pieces(onlist_flag)) is not None:
            texts = union_all(texts, chunks)
        texts = texts.selectExpr(
            "file_id",
            "validate_onlist_files",
            "struct(line_no, chars_before) AS position",
            r"IF(is_last, concat(written, '\n'), written) AS text",
        )
        self._rows, self._has = materialize_with_metrics(
            read_specs(texts), aliases="any(kind = 'alias')"
        )
        self.written = self._rows.where("kind = 'region'")
        self.documents = (
            files.files.select("file_id")
            .join(self._rows.where("kind = 'document'"), "file_id", "left")
            .selectExpr(
                "file_id",
                "nvl2(kind, problem, 'the document is empty') AS problem",
                *("misfit", "version", "modality_count", "region_count"),
            )
        )

    @property
    def regions(self) -> DataFrame:
        """The regions at all nesting levels."""
        return self._placed.where("kind = 'region'")

    @property
    def reads(self) -> DataFrame:
        """The sequencing reads, each with its distinct filenames and its file_count."""
        return self._placed.where("kind = 'read'")

    @property
    def modalities(self) -> DataFrame:
        """The modalities listed in each document."""
        return self._placed.where("kind = 'modality'").select(
            "file_id", "kind", "path", "modality"
        )

    @cached_property
    def _placed(self) -> DataFrame:
        df = self._rows
        if self._has["aliases"]:
            df = materialize(expand_aliases(df))
        return df.withColumn("path", *exprs("substring(path, 2)"))

    @classmethod
    def of_documents(cls, documents: DataFrame) -> "Specs":
        """Build specs from rows of document_id, validate_onlist_files and full document_text."""
        document_lines = documents.selectExpr(
            "document_id AS file_id",
            f"'{formats.SPEC_CONTENT_TYPE}' AS content_type",
            "validate_onlist_files",
            "1L AS line_no",
            "document_text AS line_text",
        )
        return cls(PartitionedFiles(document_lines, document_lines))


def regions(specs: Specs) -> DataFrame:
    """Return one row per region at any depth, skipping ``get_quarantined_documents``."""
    oversized_documents = Lookup.computed(
        _find_oversized_documents(specs).select("file_id"), "file_id"
    )
    return oversized_documents.join(specs.regions, "path", "anti").selectExpr(
        "file_id",
        "path AS region_path",
        "id AS region_id",
        "sequence AS region_sequence",
        "min_len",
        "max_len",
        "onlist_filename",
    )


def unreadable(specs: Specs) -> DataFrame:
    """Return the documents that cannot be parsed, with the reason."""
    return specs.documents.where("problem IS NOT NULL").selectExpr(
        "file_id", "problem AS reason"
    )


def get_quarantined_documents(specs: Specs) -> DataFrame:
    """Return ``unreadable`` documents and those whose region count reaches the overflow limit."""
    reason = "concat('its aliases stand for ', region_count, ' regions, which no table can hold')"
    return union_all(
        unreadable(specs),
        _find_oversized_documents(specs).selectExpr("file_id", f"{reason} reason"),
    )


def _find_oversized_documents(specs: Specs) -> DataFrame:
    return specs.documents.where(f"region_count >= {COUNT_OVERFLOW}")


def find_length_errors(regions: DataFrame) -> DataFrame:
    """Return regions whose sequence is shorter than min_len or longer than max_len."""
    return regions.where(
        "min_len IS NOT NULL AND max_len IS NOT NULL "
        "AND sequence_length NOT BETWEEN min_len AND max_len"
    ).selectExpr(
        *("file_id", "'sequence_length' AS rule_name", "path", "times"),
        f"""concat("'", {format_nullable('id')}, "' sequence '", sequence, "' has length ",
            sequence_length, ', expected range (', min_len, ', ', max_len, ')') AS message""",
    )


def find_missing_files(
    df: DataFrame, filename_col: str, known_paths: DataFrame
) -> DataFrame:
    """Return rows whose ``filename_col`` value matches no base name in ``known_paths``."""
    known_filenames = known_paths.toDF("path").selectExpr(
        f"{base_name('path')} AS {filename_col}", "1 AS side"
    )
    by_filename = known_filenames.union(df.selectExpr(filename_col, "2")).groupBy(
        filename_col
    )
    matched_filenames = (
        by_filename.agg(*exprs("bit_or(side) AS sides"))
        .where("sides = 3")
        .select(filename_col)
    )
    return Lookup.computed(matched_filenames, filename_col).join(
        df, "file_id, path", "anti"
    )


def find_onlist_errors(regions: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Return regions whose barcode list file is missing from ``known_paths``."""
    regions_to_check = regions.where(
        "validate_onlist_files AND onlist_filename IS NOT NULL"
    )
    return find_missing_files(
        regions_to_check, "onlist_filename", known_paths
    ).selectExpr(
        *("file_id", "'onlist_exists' AS rule_name", "path", "times"),
        "concat(onlist_filename, ' does not exist') AS message",
    )


def check_files(specs: Specs, known_paths: DataFrame) -> DataFrame:
    """Return each document's outcome, its rule errors as ``messages``, and a failure ``detail``.

    For rule errors, the detail is a JSON list of error_type, error_message and error_object. An
    error is repeated for every occurrence of its region, including aliases. If the list would
    exceed the maximum value size, each error appears once with the count appended to its message.
    """
    labels = case_when("error.rule_name", _REPORT_LABELS)
    error_struct = f"""struct({labels}[0] AS error_type, error.message AS error_message,
        {labels}[1] AS error_object)"""
    message_with_count = "IF(e.times > 1, concat(e.message, ' (', e.times, ' times)'), e.message) AS message"
    error_list_expr = f"""flatten(transform(broken, e -> IF(
        bytes <= {get_max_value_bytes(known_paths.sparkSession)}, array_repeat(e, int(e.times)),
        array(struct({message_with_count}, e.rule_name AS rule_name, e.times AS times)))))"""
    errors_by_file = (
        union_all(
            find_length_errors(specs.written),
            find_onlist_errors(specs.written, known_paths),
        )
        .groupBy("file_id")
        .agg(
            *exprs(
                "sort_array(collect_list(struct(message, rule_name, times))) AS broken",
                f"sum(times * {_ERROR_BYTES}) AS bytes",
            )
        )
        .selectExpr("file_id", f"{error_list_expr} AS broken")
    )
    return (
        specs.documents.join(errors_by_file, "file_id", "left")
        .selectExpr(
            "*",
            f"""CASE
                WHEN problem IS NOT NULL THEN 'unreadable'
                WHEN NOT version <=> '{REQUIRED_VERSION}' THEN 'wrong version'
                WHEN array_size(broken) > 0 THEN 'rule errors'
                ELSE 'valid'
            END AS outcome""",
        )
        .selectExpr(
            "file_id",
            "outcome",
            "IF(outcome = 'rule errors', broken.message, array()) AS messages",
            f"""CASE outcome
                WHEN 'unreadable' THEN problem
                WHEN 'wrong version' THEN concat('{WRONG_VERSION}',
                    {format_nullable('version')}, ', while version {REQUIRED_VERSION} is required.')
                WHEN 'rule errors' THEN to_json(transform(broken, error -> {error_struct}))
            END AS detail""",
        )
    )
