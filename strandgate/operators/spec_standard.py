"""Additional consistency rules for the modalities, regions and reads of sequencing specs.

Every rule is a filter, join or aggregation over the flattened documents.
"""

from pyspark.sql import DataFrame

from strandgate.functions.sql import exprs, literal, is_in
from strandgate.operators.specs import (
    REQUIRED_VERSION,
    Specs,
    find_length_errors,
    find_onlist_errors,
)
from strandgate.scaling.joins import union_all
from strandgate.scaling.ordering import with_running_totals

# Rules that flag missing information rather than invalid content.
WARNINGS = ("modalities_given",)

_IS_TOP_LEVEL = "NOT contains(path, '.')"

# Row-level rules for regions and reads: rule name -> (violation predicate, error message).
_REGION_RULES = {
    "region_id_given": ("id IS NULL", "has no region_id"),
    "length_range": (
        "min_len < 0 OR min_len > max_len",
        "has an impossible length range",
    ),
    "sequence_type_known": (
        "sequence_type NOT IN ('fixed', 'random', 'onlist', 'joined')",
        "has an unknown sequence_type",
    ),
    "onlist_given": (
        "sequence_type = 'onlist' AND onlist_filename IS NULL",
        "names no onlist",
    ),
    "joined_has_regions": (
        "(sequence_type = 'joined') <> (children IS NOT NULL)",
        "must have regions if and only if it is joined",
    ),
    "placeholder_sequence": (
        """(sequence_type = 'random' AND sequence RLIKE '[^X]')
            OR (sequence_type = 'onlist' AND sequence RLIKE '[^N]')""",
        "must spell a random sequence with X and an onlist sequence with N",
    ),
    "sub_region_lengths": (
        "min_len <> children.min_len OR max_len <> children.max_len",
        "has a length range other than the sum of its regions'",
    ),
}
_READ_RULES = {
    "read_id_given": ("id IS NULL", "has no read_id"),
    "length_range": _REGION_RULES["length_range"],
    "read_strand": (
        "strand IS NULL OR strand NOT IN ('pos', 'neg')",
        "needs strand pos or neg",
    ),
    "read_modality": (
        "is_listed IS NULL",
        "has a modality that the document doesn't list",
    ),
    "read_primer": (
        "is_region IS NULL",
        "has a primer_id that is no region of its modality",
    ),
}


def _format_violations(
    df: DataFrame, rule_name: str, message: str, path: str = "path"
) -> DataFrame:
    return df.selectExpr(
        "file_id",
        f"'{rule_name}' AS rule_name",
        f"{path} AS path",
        f"{message} AS message",
    )


def _apply_rules(
    df: DataFrame, kind: str, rules: dict[str, tuple[str, str]]
) -> DataFrame:
    violation_exprs = ", ".join(
        f"IF({predicate}, struct('{name}' AS rule_name, {literal(message)} AS text), NULL)"
        for name, (predicate, message) in rules.items()
    )
    return (
        df.selectExpr(
            "file_id", "path", "id", f"inline(array_compact(array({violation_exprs})))"
        )
        .selectExpr("*", f"concat('{kind} ', nvl(id, path), ' ', text) AS message")
        .drop("id", "text")
    )


def _check_unique(
    df: DataFrame, rule_name: str, label: str, value_expr: str
) -> DataFrame:
    duplicates = (
        df.selectExpr("file_id", "path", f"{value_expr} AS value")
        .groupBy("file_id", "value")
        .agg(*exprs("count(*) AS times", "min(path) AS path"))
        .where("value IS NOT NULL AND times > 1")
    )
    return _format_violations(
        duplicates, rule_name, f"concat('{label} ', value, ' occurs ', times, ' times')"
    )


def _check_document_rules(specs: Specs, modalities: DataFrame) -> list[DataFrame]:
    readable = specs.documents.where("problem IS NULL")
    top_level_regions = specs.regions.selectExpr(
        "file_id", "path", "id AS modality"
    ).where(_IS_TOP_LEVEL)
    regions_to_check = top_level_regions.join(
        readable.where("modality_count IS NOT NULL").select("file_id"), "file_id"
    )
    null_path = "string(NULL)"
    return [
        _format_violations(
            specs.documents.where("problem IS NOT NULL"),
            "readable",
            "problem",
            null_path,
        ),
        _format_violations(
            readable.where(f"NOT version <=> '{REQUIRED_VERSION}'"),
            "version",
            f"'seqspec_version must be {REQUIRED_VERSION}'",
            null_path,
        ),
        _format_violations(
            readable.where("misfit IS NOT NULL"), "well_typed", "misfit", null_path
        ),
        _format_violations(
            readable.where("modality_count IS NULL AND misfit IS NULL"),
            "modalities_given",
            "'no modalities are listed'",
            null_path,
        ),
        _check_unique(
            modalities.selectExpr("*", f"{null_path} AS path"),
            "unique_modalities",
            "modality",
            "modality",
        ),
        _format_violations(
            modalities.join(top_level_regions, ["file_id", "modality"], "anti"),
            "modality_has_region",
            "concat('modality ', nvl(modality, 'None'), ' has no top-level region')",
            null_path,
        ),
        _format_violations(
            regions_to_check.join(modalities, ["file_id", "modality"], "anti"),
            "region_is_modality",
            "concat('top-level region ', nvl(modality, path), ' is not a listed modality')",
        ),
    ]


def _check_region_rules(specs: Specs) -> list[DataFrame]:
    child_regions = specs.regions.where(f"NOT ({_IS_TOP_LEVEL})").selectExpr(
        r"struct(file_id, regexp_replace(path, r'\.\d+$', '') AS path) AS parent",
        "bigint(substring_index(path, '.', -1)) AS position",
        "sequence",
        "min_len",
        "max_len",
    )
    length_exprs = {
        "min_len": "min_len",
        "max_len": "max_len",
        "bases": "length(sequence)",
    }
    sum_exprs = ", ".join(
        f"IF(count({expr}) = count(*), try_sum({expr}), NULL) AS {name}"
        for name, expr in length_exprs.items()
    )
    child_totals = child_regions.groupBy("parent").agg(
        *exprs(f"struct({sum_exprs}) AS children")
    )
    regions = specs.regions.selectExpr("*", "struct(file_id, path) AS parent")
    regions = regions.join(child_totals, "parent", "left")

    # A joined sequence must match its children's total length and contain each at its offset.
    parent_regions = regions.where(
        "sequence IS NOT NULL AND children.bases IS NOT NULL"
    ).selectExpr(
        "parent", "file_id", "path", "id", "sequence AS whole", "children.bases"
    )
    mismatches = (
        with_running_totals(
            child_regions,
            "parent",
            "position",
            {"part_end": "nvl(length(sequence), 0)"},
        )
        .join(parent_regions, "parent")
        .where(
            "length(whole) <> bases OR NOT endswith(left(whole, int(part_end)), sequence)"
        )
        .select("file_id", "path", "id")
        .distinct()
    )
    message = "concat('region ', nvl(id, path), ' is not the sequences of its regions in a row')"
    return [
        _apply_rules(regions, "region", _REGION_RULES),
        _format_violations(mismatches, "joined_sequence", message),
        _check_unique(specs.regions, "unique_region_ids", "region_id", "id"),
        find_length_errors(specs.regions),
    ]


def _check_read_rules(specs: Specs, modalities: DataFrame) -> list[DataFrame]:
    modality_regions = specs.regions.selectExpr(
        "file_id", "path AS top", "id AS modality"
    )
    primers = (
        specs.regions.selectExpr(
            "file_id", "substring_index(path, '.', 1) AS top", "id AS primer_id"
        )
        .join(specs.reads, ["file_id", "primer_id"], "semi")
        .join(modality_regions, ["file_id", "top"])
        .selectExpr("file_id", "modality", "primer_id", "true AS is_region")
    )
    reads = specs.reads.join(
        modalities.selectExpr("*", "true AS is_listed").distinct(),
        ["file_id", "modality"],
        "left",
    ).join(primers.distinct(), ["file_id", "modality", "primer_id"], "left")
    primer_key = "concat(modality, '/', primer_id, ' on strand ', strand)"
    return [
        _apply_rules(reads, "read", _READ_RULES),
        _check_unique(specs.reads, "unique_read_ids", "read_id", "id"),
        _check_unique(specs.reads, "unique_primer_strand", "primer", primer_key),
    ]


def check_documents(specs: Specs, known_paths: DataFrame) -> DataFrame:
    """Return one row per rule violation: file_id, rule_name, severity, path and message.

    ``path`` identifies the affected region or read and is null for document-level violations.
    """
    modalities = specs.modalities.select("file_id", "modality")
    return union_all(
        *_check_document_rules(specs, modalities),
        *_check_region_rules(specs),
        *_check_read_rules(specs, modalities),
        find_onlist_errors(specs.regions, known_paths),
    ).selectExpr(
        "file_id",
        "rule_name",
        f"IF({is_in('rule_name', WARNINGS)}, 'warning', 'error') AS severity",
        "path",
        "message",
    )
