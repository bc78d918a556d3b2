"""All errors of a table in reading order, and the verdict and report built from them."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from strandgate.functions.sql import any_of, case_when, exprs, literal, eval_once, is_in
from strandgate.operators.tabular import cell_rules, inference, structure
from strandgate.operators.tabular.cell_rules import CELL_KEY
from strandgate.operators.tabular.long_rows import LongRows
from strandgate.operators.tabular.row_rules import (
    RowRule,
    apply_row_rules,
    get_referenced_fields,
    find_row_rule_errors,
)
from strandgate.operators.tabular.tables import DECLARED_FIELD, Tables
from strandgate.runtime import (
    get_block_rows,
    run_concurrently,
    materialize,
    materialize_with_metrics,
)
from strandgate.scaling.joins import Lookup, union_all
from strandgate.scaling.ordering import take_first_rows_per_key, with_running_totals

DETAILS_PER_TYPE = 2

# A long table is cut at most this many rows after the one at which it reaches its error limit.
_STRETCH_ROWS = 64

DESCRIPTIONS = {
    "blank-label": "A column has an empty label.",
    "blank-row": "A row has no values.",
    "constraint-error": "A field value does not conform to a constraint.",
    "duplicate-label": "A label repeats that of an earlier column.",
    "extra-cell": "A row has more cells than the table has columns.",
    "extra-label": "The header has a column that the schema does not declare.",
    "incorrect-label": "A label differs from the field name that the schema declares there.",
    "missing-cell": "A row has fewer cells than the table has columns.",
    "missing-label": "The header lacks a column that the schema declares.",
    "type-error": "A value does not fit the type of its column.",
    "unique-error": "A value repeats in a field that must be unique.",
}

_SHAPE_NOTE = """CASE WHEN is_blank THEN 'the row is blank'
    WHEN cell IS NULL THEN concat('the row has no cell at position ', field_number)
    ELSE concat('the row has an extra cell at position ', field_number) END"""
_ITEM_NOTE = (
    """concat('array item ', item_number, ' breaks constraint "', rule_name, '"')"""
)
_LABEL_NOTE = """CASE error_type
    WHEN 'missing-label' THEN concat('no label for field "', field_name, '"')
    WHEN 'blank-label' THEN 'the label is empty'
    WHEN 'duplicate-label' THEN concat('label "', label, '" occurs earlier')
    WHEN 'extra-label' THEN concat('label "', label, '" is not declared')
    ELSE concat('label "', label, '" should be "', field_name, '"') END"""


def _error_struct(error_type: str, note: str, is_row_rule: bool = False) -> str:
    return f"struct({error_type} AS error_type, {note} AS note, {is_row_rule} AS is_row_rule)"


def _type_error_struct(type_name: str) -> str:
    return _error_struct("'type-error'", f"""concat('type is "', {type_name}, '"')""")


def _constraint_error_struct(note: str, is_row_rule: bool = False) -> str:
    return _error_struct("'constraint-error'", note, is_row_rule)


# The faults that show in a cell by itself: when there is one, and what it is.
_LOCAL_FAULTS = {
    "shape": (
        f"{structure.SHAPE_ERROR} IS NOT NULL",
        _error_struct(structure.SHAPE_ERROR, _SHAPE_NOTE),
    ),
    "type": ("state = 'misfit'", _type_error_struct("field.type")),
    **{
        name: (is_broken, _constraint_error_struct(note))
        for name, (is_broken, note) in cell_rules.CONSTRAINTS.items()
    },
    "target": (
        cell_rules.LACKS_TARGET,
        _constraint_error_struct(cell_rules.TARGET_NOTE, is_row_rule=True),
    ),
}
_IS_FAULTY = {name: condition for name, (condition, _) in _LOCAL_FAULTS.items()}
_FAULT = case_when(
    "rule_name", {name: fault for name, (_, fault) in _LOCAL_FAULTS.items()}
)
_LABEL_FAULT = _error_struct("error_type", _LABEL_NOTE)
_UNIQUE_FAULT = _error_struct(
    "'unique-error'", "concat('the same as in row ', first_row_number)"
)


def find_candidate_cells(rows: DataFrame) -> DataFrame:
    """The cells that are faulty, or have yet to be judged by their items or their column."""
    last = """IF(fields IS NULL AND size(cells) = width, 0,
        greatest(size(cells), width, IF(is_targeting, size(fields), 0)))"""
    return _filter_candidate_cells(
        cell_rules.classify_cells(cell_rules.with_targeting(rows), last)
    )


def _filter_candidate_cells(cells: DataFrame) -> DataFrame:
    return cells.selectExpr(
        *CELL_KEY,
        *("schema_name", "error_limit", "width", "is_blank", "is_targeting"),
        *("state", "cell", "vast"),
        f"{eval_once(any_of(_IS_FAULTY.values()))} AS is_faulty",
        f"{cell_rules.HAS_ITEM_RULES} AS has_item_rules",
        f"{cell_rules.MUST_BE_UNIQUE} AS must_be_unique",
    ).where("is_faulty OR has_item_rules OR must_be_unique OR state = 'surplus'")


def all_errors(
    tables: Tables,
    row_rules: Sequence[RowRule] = (),
    allow_extra_columns: bool = True,
    skip_errors: Collection[str] = (),
) -> DataFrame:
    """Every error of every table, without any cap.

    Tables without a schema are checked for labels and shape only. Columns beyond the declared
    ones are held to their inferred type, or reported if ``allow_extra_columns`` is off.
    ``skip_errors`` names error types to leave out. Only where lines come in pieces does the error
    limit apply here already, to each line by itself.
    """
    errors = _find_errors(tables, None, row_rules, allow_extra_columns)
    return (
        errors.where(f"NOT {is_in('error_type', skip_errors)}")
        if skip_errors
        else errors
    )


def find_capped_errors(
    tables: Tables,
    row_rules: Sequence[RowRule] = (),
    allow_extra_columns: bool = True,
    skip_errors: Collection[str] = (),
) -> DataFrame:
    """The ``capped`` of ``all_errors``, without writing out the errors far beyond a limit.

    The faulty cells of long tables are only counted at first. Rows after the stretch in which a
    table reaches its limit then serve for nothing but the types of its undeclared columns.
    """
    long = (
        None
        if skip_errors
        else tables.longer_than(get_block_rows(tables.files.sparkSession))
    )
    if long is None:
        return capped(all_errors(tables, row_rules, allow_extra_columns, skip_errors))
    per_stretch = materialize(
        find_candidate_cells(_find_candidate_rows(long, allow_extra_columns))
        .where("is_faulty")
        .groupBy(
            "file_id",
            "error_limit",
            *exprs(f"row_number DIV {_STRETCH_ROWS} AS stretch"),
        )
        .count()
    )
    last_rows = (
        with_running_totals(per_stretch, "file_id", "stretch", {"so_far": "count"})
        .where("so_far >= error_limit")
        .groupBy("file_id")
        .agg(*exprs(f"(min(stretch) + 1) * {_STRETCH_ROWS} - 1 AS last_row"))
    )
    return capped(
        _find_errors(*tables.parted_after(last_rows), row_rules, allow_extra_columns)
    )


def _find_candidate_rows(tables: Tables, allow_extra_columns: bool) -> DataFrame:
    rows = tables.rows(skip=tables.is_clean)
    if allow_extra_columns:
        return rows
    return rows.withColumn("width", *exprs("least(width, array_size(fields))"))


def _find_errors(
    tables: Tables,
    unjudged: Tables | None,
    row_rules: Sequence[RowRule],
    allow_extra_columns: bool,
) -> DataFrame:
    def located(frame: DataFrame, fault: str) -> DataFrame:
        return frame.selectExpr(*CELL_KEY, "error_limit", f"{fault} AS fault")

    labels = structure.label_errors(tables)
    if not allow_extra_columns:
        labels = union_all(labels, structure.find_extra_labels(tables))
    suspects, long = (
        find_candidate_cells(_find_candidate_rows(tables, allow_extra_columns)),
        None,
    )
    if tables.long_lines is not None:
        long = LongRows(tables, get_referenced_fields(row_rules), allow_extra_columns)
        labels = union_all(
            labels, structure.find_long_header_errors(long.labels, allow_extra_columns)
        )
        suspects = union_all(
            suspects, _filter_candidate_cells(cell_rules.with_state(long.cells))
        )
    suspects, occurs = materialize_with_metrics(
        suspects,
        faults="any(is_faulty)",
        lists="any(has_item_rules)",
        keys="any(must_be_unique)",
        surplus="any(state = 'surplus')",
    )
    declared = tables.with_fields(suspects, "file_id, row_number").selectExpr(
        "*", DECLARED_FIELD
    )

    def faults() -> DataFrame:
        return located(
            cell_rules.explode_matching_rules(declared.where("is_faulty"), _IS_FAULTY),
            _FAULT,
        )

    def lists() -> DataFrame:
        own = declared.where("has_item_rules").select("*", "field.items")
        kept = (*CELL_KEY, "error_limit", "items")
        texts = own.select(*kept, "cell")
        if long is not None:
            vast = Lookup.computed(
                own.where("vast IS NOT NULL").select(*kept), *CELL_KEY
            )
            texts = union_all(texts, vast.join(long.items, "items_before"))
        return located(
            cell_rules.find_invalid_items(texts), _constraint_error_struct(_ITEM_NOTE)
        )

    def keys() -> DataFrame:
        values = suspects.where("must_be_unique")
        values = values.withColumn("cell", *exprs("nvl(vast.identity, cell)"))
        return located(cell_rules.find_duplicate_values(values), _UNIQUE_FAULT)

    def surplus() -> DataFrame:
        further = inference.get_extra_column_values(unjudged) if unjudged else None
        misfits = inference.find_type_mismatches(
            suspects.where("state = 'surplus'"), further=further
        )
        return located(misfits, _type_error_struct("inferred_type"))

    needed = [step for step in (faults, lists, keys, surplus) if occurs[step.__name__]]
    found = run_concurrently(suspects.sparkSession, *needed)
    found.append(
        located(labels.selectExpr("*", "bigint(NULL) AS row_number"), _LABEL_FAULT)
    )
    if row_rules:
        broken = find_row_rule_errors(tables, row_rules)
        if long is not None:
            broken = union_all(broken, apply_row_rules(long.rows, row_rules))
        note = """concat('row rule "', rule_name, '" is broken')"""
        found.append(located(broken, _constraint_error_struct(note, is_row_rule=True)))
    errors = union_all(*found).select(*CELL_KEY, "error_limit", "fault.*")
    return errors if long is None else _limit_errors_per_line(errors)


def _limit_errors_per_line(errors: DataFrame) -> DataFrame:
    """Of a line's errors, which may be countless, as many as its table's limit can let through."""
    line = "struct(file_id, nvl(row_number, 0), is_row_rule) AS line"
    order = "nvl(field_number, 0)", ["error_type", "note"]
    first = take_first_rows_per_key(
        errors.selectExpr("*", line), "line", *order, "error_limit"
    )
    return first.select(errors.columns)


def capped(errors: DataFrame) -> DataFrame:
    """Each table's first errors in reading order, up to its limit, numbered in ``seq``."""
    order = ["is_row_rule", "field_number", "error_type", "note"]
    return take_first_rows_per_key(
        errors, "file_id", "nvl(row_number, 0)", order, "error_limit"
    ).selectExpr(
        "file_id", "int(seq) AS seq", "row_number", "field_number", "error_type", "note"
    )


def summarize_errors(capped_errors: DataFrame) -> DataFrame:
    """Per table and error type: error_count, a description and the ``first`` few errors.

    Submitters choose their own limit, so the first errors are picked block by block.
    """
    block = f"seq DIV {get_block_rows(capped_errors.sparkSession)}"
    error = "struct(seq, row_number, field_number, note)"
    description = case_when(
        "error_type", {name: literal(text) for name, text in DESCRIPTIONS.items()}
    )
    return (
        capped_errors.groupBy("file_id", "error_type", *exprs(block))
        .agg(
            *exprs(
                "count(*) AS errors",
                f"slice(sort_array(collect_list({error})), 1, {DETAILS_PER_TYPE}) AS first",
            )
        )
        .repartition("file_id")
        .groupBy("file_id", "error_type")
        .agg(
            *exprs(
                "sum(errors) AS error_count",
                f"slice(sort_array(flatten(collect_list(first))), 1, {DETAILS_PER_TYPE}) AS first",
            )
        )
        .selectExpr("*", f"{description} AS description")
    )


def check_files(tables: Tables, capped_errors: DataFrame) -> DataFrame:
    """A verdict per table. An invalid one has its summary as JSON in ``detail``."""
    of_type = """struct(error_type, struct(error_count AS count, description,
        transform(first, error -> struct(error.row_number AS row_number,
            error.field_number AS field_number, error.note AS note)) AS details))"""
    found = (
        summarize_errors(capped_errors)
        .groupBy("file_id")
        .agg(
            *exprs(
                "sum(error_count) AS errors",
                "sort_array(collect_list(error_type)) AS error_types",
                f"map_from_entries(sort_array(collect_list({of_type}))) AS by_type",
            )
        )
    )
    return (
        tables.with_fields(tables.files)
        .selectExpr(
            "file_id", "nvl2(fields, schema_name, NULL) AS schema_used", "error_limit"
        )
        .join(tables.headers.select("file_id", "data_rows"), "file_id", "left")
        .join(found, "file_id", "left")
        .selectExpr(
            "file_id",
            "schema_used",
            "error_limit AS error_number_limit",
            "nvl(errors, 0) AS number_of_errors",
            "nvl(error_types, array()) AS error_types",
            "errors IS NULL AS valid",
            "nvl(data_rows, 0) AS data_rows",
            """nvl2(errors, to_json(struct(schema_used AS schema, error_limit AS error_number_limit,
                errors AS number_of_errors, error_types, by_type)), NULL) AS detail""",
        )
    )


def compute_schema_change_impact(
    tables: Tables, old_schema: str, new_schema: str
) -> DataFrame:
    """For each table under ``old_schema``, its number of errors now and under ``new_schema``."""
    before, after = run_concurrently(
        tables.files.sparkSession,
        lambda: all_errors(tables).selectExpr("file_id", "false AS is_after"),
        lambda: all_errors(tables.under_schema(new_schema)).selectExpr(
            "file_id", "true AS is_after"
        ),
    )
    counts = (
        union_all(before, after)
        .groupBy("file_id")
        .agg(
            *exprs(
                "count_if(NOT is_after) AS errors_before",
                "count_if(is_after) AS errors_after",
            )
        )
    )
    return (
        tables.with_fields(tables.files)
        .where(f"schema_name = {literal(old_schema)} AND fields IS NOT NULL")
        .select("file_id")
        .join(counts, "file_id", "left")
        .fillna(0)
        .selectExpr(
            "*",
            """concat(IF((errors_before > 0) = (errors_after > 0), 'still ', 'newly '),
                IF(errors_after > 0, 'invalid', 'valid')) AS impact""",
        )
    )
