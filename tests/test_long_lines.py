"""Tests that chunked lines validate the same as whole lines. All malformed inputs are synthetic."""

import json
import random

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from strandgate.operators.tabular import validator
from strandgate.operators.tabular.row_rules import RowRule
from strandgate.operators.tabular.tables import Tables
from strandgate.plans.local_folder import scan_lines
from strandgate.queries.uploads import validate_pending_files
from strandgate.runtime import MAX_VALUE_BYTES_SETTING, CHUNK_CHARACTERS_SETTING
from strandgate.sources.filesets import UnpackedFiles
from strandgate.sources.long_lines import LongLines, assemble_cells
from strandgate.sources.objects import unpack_as
from strandgate.sources.vast_values import summarize_oversized_value
from tests.brute_force import InMemoryTables, is_number, runs, tabular
from tests.support import (
    assert_same_rows,
    make_df,
    packed,
    schema_rows,
    settings,
    staged,
    make_upload_tables,
    write_files,
    write_tables,
)

ZEROS, LETTERS = "0" * 1500, "ACGT" * 400


def condense_text(text, chunk_size):
    *parts, summary = summarize_oversized_value(
        text[i : i + chunk_size] for i in range(0, len(text), chunk_size)
    )
    return parts, summary["cell"], summary["vast"]


def joined_tokens_strategy(*tokens, most):
    return st.lists(st.sampled_from(tokens), min_size=1, max_size=most).map("".join)


@examples(max_examples=300, deadline=None, database=None)
@given(
    joined_tokens_strategy(
        *"+-.e017x", "0" * 900, "9" * 900, "9007199254740993", most=6
    ),
    st.integers(5, 999),
)
def test_placeholder_preserves_numeric_value(text, chunk_size):
    _, placeholder, metadata = condense_text(text, chunk_size)
    assert is_number(placeholder) == is_number(text) and metadata["length"] == len(text)
    assert placeholder.lstrip("+-").isdigit() == (
        is_number(text) and text.lstrip("+-").isdigit()
    )
    assert not is_number(text) or float(placeholder) == float(text)


json_scalar_strategy = st.sampled_from(
    [None, True, 0, -1.5e9, 10**900, "", "a,]", '"\\é\n' * 400]
)
values = st.recursive(
    json_scalar_strategy,
    lambda children: st.lists(children) | st.dictionaries(st.just("k"), children),
    max_leaves=6,
)
lists = st.lists(values, max_size=5).map(json.dumps)
corruption_strategy = joined_tokens_strategy(*'[]{},:"\\ 10e.', "true", '"a"', most=7)
corrupted_list_strategy = st.builds(
    lambda text, i, replacement: text[:i] + replacement + text[i + 1 :],
    lists,
    st.integers(0, 30),
    corruption_strategy,
)


@examples(max_examples=300, deadline=None, database=None)
@given(
    lists
    | corrupted_list_strategy
    | corruption_strategy
    | corruption_strategy.map("[{}]".format),
    st.integers(1, 3000),
)
def test_json_array_is_parsed_across_chunk_boundaries(text, chunk_size):
    parts, placeholder, metadata = condense_text(text, chunk_size)
    assert tabular.matches_type(placeholder, "array") == tabular.matches_type(
        text, "array"
    )
    if tabular.matches_type(text, "array"):
        expected, items = json.loads(text), []
        for part in parts:
            assert part["items_before"] == len(items)
            items += json.loads(part["cell"])
        assert metadata["items"] == len(items) == len(expected)
        for item, original in zip(items, expected):
            assert (
                item == []
                if isinstance(original, list | dict)
                else str(item)[:60] == str(original)[:60]
            )


def test_assembled_cells_do_not_depend_on_chunk_boundaries(spark):
    splitters = {
        "csv": lambda line: tabular.split(line, ","),
        "tsv": lambda line: tabular.split(line, "\t"),
        "tabs": lambda line: line.split("\t"),
        "blanks": str.split,
    }
    rng, chunks, expected = random.Random(0), [], []
    for line_no in range(1200):
        line = "".join(rng.choices('""",,\t\t aé', k=rng.randint(1, 16)))
        dialect, chunk_size = rng.choice(list(splitters)), rng.randint(1, 5)
        offsets = range(0, len(line) + line_no % 2, chunk_size)
        chunks += [
            (1, line_no, offset, line[offset : offset + chunk_size], dialect)
            for offset in offsets
        ]
        cells = splitters[dialect](line)
        expected += [
            (line_no, n, cell, len(cells), not any(cells))
            for n, cell in enumerate(cells, 1)
        ]
    schema = "file_id BIGINT, line_no BIGINT, chars_before BIGINT, text STRING, dialect STRING"
    actual = assemble_cells(
        LongLines(spark.createDataFrame(chunks, schema)).fragments()
    ).cells
    assert_same_rows(
        actual["line_no", "field_number", "cell", "cell_count", "is_blank"], expected
    )


def test_edge_case_uploads_match_reference_with_small_chunks(spark, awkward):
    with settings(spark, {CHUNK_CHARACTERS_SETTING: "11"}):
        results = validate_pending_files(spark, awkward)
    assert_same_rows(results, runs.validate_pending_files(InMemoryTables(awkward)))


def test_uploads_with_oversized_values_match_reference(spark, tmp_path):
    def make_vcf_line(allele, info="."):
        return f"chr1\t5\t.\t{allele}\tT\t.\t.\t{info}\r\n"

    texts_by_format = {
        "fasta": [
            f">a {LETTERS}\n{LETTERS}\r\n>{LETTERS}a\n>{LETTERS}b",
            f">a\n{LETTERS}>{LETTERS}\n",
            f">{LETTERS}\n>{LETTERS}\tremark\n",
            f">a\n>a {LETTERS}\n",
            f"{LETTERS}\n>a\n",
        ],
        "fastq": [
            f"@{LETTERS}\n{LETTERS}\r\n+{LETTERS}\n{LETTERS}\n@r\nA\n+\n!\n",
            f"@r\n{LETTERS}\n+\n{LETTERS}!\n",
            f"@r\n{LETTERS}X\n+\n{LETTERS}!\n",
        ],
        "bed": [
            f"#{LETTERS}\n{' ' * 2000}\nchr1{' ' * 2000}{ZEROS}1\t{ZEROS}2 \n",
            f"chr1\t{ZEROS}2\t{ZEROS}2\n",
            f"chr1\t1\t1{ZEROS}\n",
            f"chr1{ZEROS}\t1\t2\n",
            "chr1\t1\t2" + "\tx" * 900,
        ],
        "vcf": [
            make_vcf_line(LETTERS.lower(), LETTERS),
            make_vcf_line(f"{LETTERS}C"),
            make_vcf_line(LETTERS * 2),
            make_vcf_line("", LETTERS),
            LETTERS,
        ],
        "csv": [
            f'a,b\n"{LETTERS},""",{LETTERS}\n',
            f"a\n{LETTERS},\n",
            f"{LETTERS},{LETTERS}\n",
        ],
        "yaml": [
            f"seqspec_version: 0.3.0\nlibrary_spec: [{{sequence: {LETTERS}, {bounds}}}]"
            for bounds in (
                "min_len: 1600, max_len: 1600",
                "min_len: 1, max_len: 1599",
                ": ]",
            )
        ],
    }
    metadata = dict(assembly="GRCh38", file_format_type="bed3", content_type="seqspec")
    uploads = {
        f"{file_format}{number}": (
            packed(text),
            {"file_format": file_format, **metadata},
        )
        for file_format, texts in texts_by_format.items()
        for number, text in enumerate(texts)
    }
    genome = enumerate([">chr1", f"{LETTERS}ACGTACGT"], 1)
    folder = write_tables(
        tmp_path,
        **make_upload_tables(**uploads),
        chrom_sizes=[dict(assembly="GRCh38", chrom="chr1", chrom_size=100)],
        genome_lines=[
            dict(assembly="GRCh38", line_no=n, line_text=text) for n, text in genome
        ],
    )
    with settings(
        spark, {CHUNK_CHARACTERS_SETTING: "100", MAX_VALUE_BYTES_SETTING: "1100"}
    ):
        results = validate_pending_files(spark, folder)
    assert_same_rows(results, runs.validate_pending_files(InMemoryTables(folder)))
    valid_uuids = results.where("upload_status = 'validated'").select("uuid")
    assert_same_rows(
        valid_uuids, [(f"{file_format}0",) for file_format in texts_by_format]
    )


def field(name, field_type, item_schema=None, **constraints):
    return {
        "name": name,
        "type": field_type,
        "constraints": constraints,
        "arrayItem": item_schema,
    }


SCHEMA = {
    "fields": [
        field("key", "string", unique=True, maxLength=1601),
        field("whole", "integer", minimum=1, enum=["1", "2"]),
        field("real", "number", minimum=0.5, required=True),
        field(
            "list",
            "array",
            {"type": "integer", "constraints": {"minimum": 0}},
            maxLength=700,
        ),
        field("bases", "string", pattern="[ACGT]*"),
        field("targeting", "boolean"),
        field("guide_start", "integer"),
    ]
}
HEADER = "key,whole,real,list,bases,targeting,guide_start"
TABLES = [
    [
        f"#{LETTERS}",
        f"{HEADER},more",
        f'{LETTERS}a,1,{ZEROS}.5{ZEROS},"[{"1," * 690}2]",{LETTERS},true,{ZEROS}7,{ZEROS}1',
        f'{LETTERS}b,{ZEROS}1,.4{ZEROS}9,"[{"1," * 800}-2,[0],""x""]",{LETTERS}N,true,{ZEROS},1',
        f'"{LETTERS}a",1{ZEROS},,"[{"1," * 800}]",A,{ZEROS}1,1,{LETTERS}',
        f"{LETTERS}ab,-{ZEROS}3,1e{ZEROS}1,[],T{LETTERS},true",
        *(f"{n},1,1,[],A,false,1,{n}" for n in range(30)),
        f"0,1,1,[],{LETTERS},false,1,1,surplus,{LETTERS}",
        "," * 3000,
    ],
    [f"key,{LETTERS},,{LETTERS}", "a,1", f"b,1,1,[],{LETTERS}"],
    [
        HEADER + "".join(f",c{n % 1400}" for n in range(1500)),
        "a,1,1",
        "b,1,1" + ",1" * 4000,
    ],
    ["," * 5000, "a"],
]


@pytest.mark.parametrize("allow_extra_columns", [True, False])
def test_chunked_and_unchunked_tables_report_same_errors(spark, allow_extra_columns):
    metadata = dict(
        file_format="csv", content_type="guide RNA sequences", schema_name="own"
    )
    unchunked_files = staged(spark, *((lines, metadata) for lines in TABLES))
    stored_objects = [
        dict(object_path=f"/in/file{number}", object_bytes="\r\n".join(lines).encode())
        for number, lines in enumerate(TABLES, 1)
    ]
    rules = [RowRule("start", "own", "bases", ("bases",), "startswith(bases, 'T')")]

    def collect_errors(files):
        tables = Tables(
            files, make_df(spark, "table_schemas", schema_rows({"own": SCHEMA}))
        )
        errors = validator.find_capped_errors(tables, rules, allow_extra_columns)
        # Compare note prefixes because oversized header labels are truncated in error notes.
        return errors.withColumn("note", errors.note.substr(1, 70)).collect()

    expected = collect_errors(unchunked_files)
    assert len({(error.error_type, error.note[:16]) for error in expected}) > 15
    with settings(spark, {CHUNK_CHARACTERS_SETTING: "100"}):
        unpacked = unpack_as(make_df(spark, "stored_objects", stored_objects), "text")
        files = unchunked_files.files.selectExpr("*", "file_path AS object_path")
        chunked_files = UnpackedFiles(files, unpacked.runs, unpacked.pieces, size=1000)
        assert_same_rows(collect_errors(chunked_files), expected)


def test_scan_returns_one_row_per_line_regardless_of_length(spark, tmp_path, output):
    long_line, oversized_line = (
        "".join(map(str, range(count))) for count in (300_000, 500_000)
    )
    content = packed(f">a\n{oversized_line}\n{long_line}\r\nAC\n")
    folder = write_files(
        tmp_path / "files", {"a.fasta": content, "cut.fasta": content[:-1]}
    )
    with settings(spark, {MAX_VALUE_BYTES_SETTING: "2000000"}):
        lines = scan_lines(spark, folder, output)
    expected = enumerate([">a", None, f"{long_line}\r", "AC"], 1)
    assert_same_rows(lines, [("/a.fasta", *line) for line in expected])
    chunks = output.read("line_pieces").orderBy("chars_before").collect()
    assert {(chunk.object_path, chunk.line_no) for chunk in chunks} == {("/a.fasta", 2)}
    assert "".join(chunk.text for chunk in chunks) == oversized_line
    assert_same_rows(output.read("quarantine"), [("/cut.fasta", "damaged gzip")])
