"""Tabular validation tests on small inputs with known results. Invalid cells are synthetic."""

import itertools
import json
import random
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, length

from strandgate.functions.cells import is_json_list, split_cells
from strandgate.operators.tabular import (
    cell_rules,
    inference,
    profile,
    structure,
    validator,
)
from strandgate.operators.tabular.row_rules import RowRule
from strandgate.operators.tabular.tables import Tables
from strandgate.plans.loads import load_tables
from strandgate.plans.staged import validate_tables
from strandgate.queries.tabular import tabular_file_check
from strandgate.runtime import BLOCK_ROWS_SETTING, materialize
from strandgate.sources.builtin_schemas import DESCRIPTORS
from strandgate.sources.resource_files import build_schema_table
from strandgate.sources.tables import Inputs
from tests.awkward import EDGE_CASE_CELLS
from tests.brute_force import InMemoryTables, tabular
from tests.support import assert_same_rows, schema_rows, settings, staged, write_tables

GUIDE_CONTENT_TYPE = "guide RNA sequences"
GUIDE_FIELDS = [field["name"] for field in DESCRIPTORS[GUIDE_CONTENT_TYPE]["fields"]]
COUNTS_SCHEMA = {
    "fields": [
        {"name": "name", "constraints": {"required": True}},
        {"name": "reads", "type": "integer", "constraints": {"minimum": 1}},
    ]
}
COUNTS_METADATA = {"file_format": "csv", "schema_name": "counts"}


def guide(**overrides):
    values = (
        dict(zip(GUIDE_FIELDS, "g1 ACGT True targeting chr1 5 9 + NGG".split()))
        | overrides
    )
    return "\t".join(values.get(name, "") for name in GUIDE_FIELDS)


@pytest.fixture
def schemas(spark):
    return build_schema_table(spark, {**DESCRIPTORS, "counts": COUNTS_SCHEMA})


def test_split_cells_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(chars) for n in range(8) for chars in itertools.product('a,"', repeat=n)
    ]
    lines_df = spark.createDataFrame([(line,) for line in lines], "line STRING")
    assert_same_rows(
        lines_df.selectExpr("line", split_cells("line", ",")),
        [(line, tabular.split(line, ",")) for line in lines],
    )


def test_is_json_list_matches_strict_parser(spark):
    tokens = ("[", "]", "{", "}", ",", ":", '"a"', "0", " ")
    cells = [
        "[" + "".join(rest)
        for n in range(6)
        for rest in itertools.product(tokens, repeat=n)
    ]
    cells += [
        *EDGE_CASE_CELLS,
        '[{"a":0,"a":1}]',
        '[0],"a":[0]',
        "[" + '"x",' * 20_000 + "1]",
    ]
    cells_df = spark.createDataFrame([(cell,) for cell in cells], "cell STRING")
    assert_same_rows(
        cells_df.where(is_json_list("cell")),
        [(cell,) for cell in cells if tabular.matches_type(cell, "array")],
    )


def test_builtin_schemas_match_sample_schemas(sample):
    sample_schemas = {
        row.schema_name: json.loads(row.descriptor_json)
        for row in InMemoryTables(sample).table_schemas
    }
    assert DESCRIPTORS == {name: sample_schemas[name] for name in DESCRIPTORS}


def test_fast_path_accepts_valid_rows_and_rejects_all_invalid_rows(spark, tmp_path):
    """Generate edge cases by replacing a single cell in an otherwise valid row."""
    rng = random.Random(5)
    defaults = {
        "string": "x",
        "integer": "3",
        "number": "0.5",
        "boolean": "True",
        "array": "[]",
    }
    files, lines = [], []
    for file_id, (name, delimiter) in enumerate(itertools.product(DESCRIPTORS, ",\t")):
        fields = DESCRIPTORS[name]["fields"]
        valid_row = [
            f.get("constraints", {}).get("enum", [defaults[f["type"]]])[0]
            for f in fields
        ]
        rows = [[field["name"] for field in fields], valid_row, [""] * len(valid_row)]
        for index, cell in itertools.product(range(len(valid_row)), EDGE_CASE_CELLS):
            cell_text = rng.choice([cell, cell, '"{}"'.format(cell.replace('"', '""'))])
            rows.append([*valid_row[:index], cell_text, *valid_row[index + 1 :]])
        file_format = "csv" if delimiter == "," else "tsv"
        files.append(
            dict(
                file_id=file_id,
                file_path="",
                file_format=file_format,
                content_type=name,
            )
        )
        for n, row in enumerate(rows, 1):
            lines.append(
                dict(file_id=file_id, line_no=n, line_text=delimiter.join(row))
            )
    input_dir = write_tables(
        tmp_path,
        staged_files=files,
        staged_lines=lines,
        table_schemas=schema_rows(DESCRIPTORS),
    )
    inputs = Inputs(spark, input_dir)
    tables = Tables(inputs.staged(), inputs["table_schemas"])
    errors = [
        (table.id, *error)
        for table in tabular.tables(InMemoryTables(input_dir))
        for error in table.errors()
    ]

    for predicate, ignored_types in (
        (tables.is_clean, ()),
        (tables.has_clean_cells, ("unique-error", "extra-cell")),
    ):
        accepted_keys = set(
            map(
                tuple,
                tables.rows()
                .where(predicate)
                .select("file_id", "row_number")
                .collect(),
            )
        )
        assert not accepted_keys & {
            error[:2] for error in errors if error[3] not in ignored_types
        }
        assert sum(row_number == 2 for _, row_number in accepted_keys) >= len(files) - 2


def test_valid_unlabeled_cells_do_not_satisfy_required_targeting_fields(spark, schemas):
    lines = ["\t".join(GUIDE_FIELDS[:4]), guide()]
    files = staged(
        spark, (lines, {"file_format": "tsv", "content_type": GUIDE_CONTENT_TYPE})
    )
    errors_df = cell_rules.targeting_errors(Tables(files, schemas))
    assert_same_rows(
        errors_df.select("field_name"), [(name,) for name in GUIDE_FIELDS[4:9]]
    )


@pytest.mark.parametrize(
    "check",
    [
        cell_rules.targeting_errors,
        cell_rules.type_errors,
        cell_rules.constraint_errors,
        cell_rules.array_item_errors,
        inference.extra_column_errors,
        profile.top_bad_values,
        structure.shape_errors,
        structure.undeclared_columns,
        validator.all_errors,
    ],
)
def test_row_skipping_preserves_results_for_any_header_width(spark, schemas, check):
    rows = [guide(), guide(targeting="False"), guide(guide_start="x", type="")]
    rows += [f"{guide()}\t{extra}" for extra in [*"123456789", "x", "1\t2"]] + [
        "",
        "g1\tACGT\tTrue",
    ]
    labels = [*GUIDE_FIELDS, "a", "b"]
    metadata = {"file_format": "tsv", "content_type": GUIDE_CONTENT_TYPE}
    files = [
        (["\t".join(labels[:width]), *rows], metadata)
        for width in range(len(labels) + 1)
    ]
    tables = Tables(staged(spark, *files), schemas)
    original_rows = Tables.rows

    def get_rows_without_skipping(self, having_field=None, skip="false"):
        return original_rows(self, having_field)

    with patch.object(Tables, "rows", get_rows_without_skipping):
        expected_df = check(tables)
    assert_same_rows(check(tables), expected_df)


def test_validates_schema_with_thousands_of_fields(spark, tmp_path):
    names = [f"f{n}" for n in range(3000)]
    rows = {1: names, 2: ["0.5"] * 3000, 3: ["0.5"] * 2999 + ["x"]}
    fields = [dict(name=name, type="number") for name in names]
    input_dir = write_tables(
        tmp_path,
        table_schemas=schema_rows({"wide": {"fields": fields}}),
        staged_files=[
            dict(file_id=1, file_path="a", file_format="csv", schema_name="wide")
        ],
        staged_lines=[
            dict(file_id=1, line_no=n, line_text=",".join(r)) for n, r in rows.items()
        ],
    )
    assert tabular_file_check(spark, input_dir).first().number_of_errors == 1


def test_materialized_cell_count_scales_with_error_limit_not_row_count(spark, schemas):
    """Type inference needs the whole third column to identify its leading values as invalid."""
    lines = ["name,reads,more", *[",x,word"] * 200, *[",x,7"] * 5000]
    tables = Tables(
        staged(spark, (lines, COUNTS_METADATA | {"max_errors": 30})), schemas
    )
    row_counts = []

    def materialize_and_count(df):
        row_counts.append((materialized_df := materialize(df)).count())
        return materialized_df

    with settings(spark, {BLOCK_ROWS_SETTING: "1000"}):
        with patch.object(validator, "materialize", materialize_and_count):
            capped_df = validator.find_capped_errors(tables)
    assert max(row_counts) < 200 and capped_df.where("field_number = 3").count() == 10
    assert_same_rows(capped_df, validator.capped(validator.all_errors(tables)))


def test_report_counts_errors_and_shows_first_two(spark, schemas, output):
    lines = [
        "# a remark",
        "\t".join(GUIDE_FIELDS),
        guide(guide_id="", type="other"),
        guide(guide_start="0"),
        guide(targeting="False", guide_chr="NaN"),
    ]
    files = staged(
        spark, (lines, {"file_format": "tsv", "content_type": GUIDE_CONTENT_TYPE})
    )
    result = validate_tables(Tables(files, schemas), output).first()
    types = DESCRIPTORS[GUIDE_CONTENT_TYPE]["fields"][3]["constraints"]["enum"]
    assert json.loads(result.detail) == {
        "schema": GUIDE_CONTENT_TYPE,
        "error_number_limit": 1000,
        "number_of_errors": 3,
        "error_types": ["constraint-error"],
        "by_type": {
            "constraint-error": {
                "count": 3,
                "description": "A field value does not conform to a constraint.",
                "details": [
                    {
                        "row_number": 3,
                        "field_number": 1,
                        "note": 'constraint "required" is "True"',
                    },
                    {
                        "row_number": 3,
                        "field_number": 4,
                        "note": f'constraint "enum" is "{types}"',
                    },
                ],
            }
        },
    }
    last = output.read("errors").where("seq = 3").first()
    assert (last.row_number, last.note) == (
        4,
        "guide_start is required when targeting is True",
    )


def test_extra_columns_can_be_forbidden_and_error_types_skipped(spark, schemas):
    tables = Tables(
        staged(spark, (["name,reads,more", "a,x,1"], COUNTS_METADATA)), schemas
    )

    def get_errors(**options):
        errors_df = validator.all_errors(tables, **options)
        return errors_df.select("row_number", "field_number", "error_type")

    assert_same_rows(get_errors(), [(2, 2, "type-error")])
    assert_same_rows(
        get_errors(allow_extra_columns=False, skip_errors=["type-error"]),
        [(None, 3, "extra-label"), (2, 3, "extra-cell")],
    )


def test_custom_schema_enforces_range_length_and_pattern_constraints(spark):
    fields = [
        {"name": "n", "type": "integer", "constraints": {"maximum": 2**62}},
        {"name": "p", "type": "number", "constraints": {"minimum": 0.25, "maximum": 1}},
        {"name": "bases", "constraints": {"minLength": 2, "pattern": "A+|C+"}},
        {"name": "genes", "type": "array", "constraints": {"maxLength": 1}},
    ]
    lines = [
        "n\tp\tbases\tgenes",
        f"{2**62}\t1\tAA\t[100]",
        f"{2**62 + 1}\t0.2\tAC\t[1,2]",
        "\t1.5\tC\t",
    ]
    files = staged(spark, (lines, {"file_format": "tsv", "schema_name": "own"}))
    errors_df = validator.all_errors(
        Tables(files, build_schema_table(spark, {"own": {"fields": fields}}))
    )
    assert_same_rows(
        errors_df.select("row_number", "note"),
        [
            (3, f'constraint "maximum" is "{2**62}"'),
            (3, 'constraint "minimum" is "0.25"'),
            (3, 'constraint "pattern" is "A+|C+"'),
            (3, 'constraint "maxLength" is "1"'),
            (4, 'constraint "maximum" is "1"'),
            (4, 'constraint "minLength" is "2"'),
        ],
    )


def test_custom_row_rule_error_sorts_last_within_row(spark, schemas):
    rule = RowRule(
        "long_name", "counts", "name", ("name", "reads"), length("name") > col("reads")
    )
    files = staged(spark, (["name,reads", "abc,0", "abc,x", "abc,5"], COUNTS_METADATA))
    errors_df = validator.capped(validator.all_errors(Tables(files, schemas), [rule]))
    assert_same_rows(
        errors_df.select("seq", "row_number", "field_number", "note"),
        [
            (1, 2, 2, 'constraint "minimum" is "1"'),
            (2, 2, 1, 'row rule "long_name" is broken'),
            (3, 3, 2, 'type is "integer"'),
        ],
    )


def test_reloading_file_replaces_its_loaded_and_quarantined_rows(
    spark, schemas, output
):
    initial_files = staged(
        spark,
        (["name,reads", "a,1", "b,0"], COUNTS_METADATA),
        (["name,reads", "c,3"], COUNTS_METADATA),
        (["name,count", "d,4"], COUNTS_METADATA),
    )
    loaded = load_tables(initial_files, schemas, "counts", output)
    bad_header = (
        3,
        2,
        "d,4",
        ['incorrect-label in field 2: label "count" should be "reads"'],
    )
    assert_same_rows(loaded.rows(), [(1, 2, "a", 1), (2, 2, "c", 3)])
    assert_same_rows(
        loaded.quarantine(),
        [
            (1, 3, "b,0", ['constraint-error in field 2: constraint "minimum" is "1"']),
            bad_header,
        ],
    )

    load_tables(
        staged(spark, (["name,reads", "b,2"], COUNTS_METADATA)),
        schemas,
        "counts",
        output,
    )
    assert_same_rows(loaded.rows(), [(1, 2, "b", 2), (2, 2, "c", 3)])
    assert_same_rows(loaded.quarantine(), [bad_header])


def test_load_tables_rejects_unknown_schema(spark, schemas, output):
    with pytest.raises(LookupError, match="absent"):
        load_tables(staged(spark), schemas, "absent", output)


def test_cardinality_estimates_are_close_to_exact_counts(sample, sample_result):
    exact = {
        row[:4]: row[4] for row in tabular.column_cardinality(InMemoryTables(sample))
    }
    approx = [
        tuple(row.values())
        for row in sample_result("approx_column_cardinality").to_pylist()
    ]
    assert sorted(row[:4] for row in approx) == sorted(exact)
    for *key, estimate in approx:
        assert 1 <= estimate <= key[3]
        assert abs(estimate - exact[tuple(key)]) <= max(2, 0.05 * exact[tuple(key)])
