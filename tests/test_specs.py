"""Tests for seqspec validation. Documents are synthetic, and some are deliberately adversarial."""

import json
import random

import pytest
import yaml

from strandgate.operators import spec_reads, spec_standard, specs
from strandgate.queries.uploads import validate_pending_files
from strandgate.sources.plain_yaml import load_plain_yaml
from tests.brute_force import InMemoryTables, specs as brute_force
from tests.support import (
    LARGE_INPUT_CONF,
    assert_same_rows,
    packed,
    settings,
    staged,
    make_upload_tables,
    write_tables,
)

SEQSPEC_METADATA = {"file_format": "yaml", "content_type": "seqspec"}


def make_valid_spec():
    def make_region(name, seq_type, sequence, **extra):
        bounds = {"min_len": len(sequence), "max_len": len(sequence)}
        return {
            "region_id": name,
            "sequence_type": seq_type,
            "sequence": sequence,
            **bounds,
            **extra,
        }

    subregions = [
        make_region("primer", "fixed", "ACG"),
        make_region("barcode", "onlist", "NN", onlist={"filename": "file1"}),
        make_region("umi", "random", "X"),
    ]
    read = {"modality": "rna", "primer_id": "primer", "min_len": 3, "max_len": 3}
    return {
        "seqspec_version": "0.3.0",
        "modalities": ["rna"],
        "library_spec": [make_region("rna", "joined", "ACGNNX", regions=subregions)],
        "sequence_spec": [
            dict(read, read_id="r1", strand="pos"),
            dict(read, read_id="r2", strand="neg"),
        ],
    }


# Each case: field path to mutate in a valid spec, new value, expected (rule, path) violations.
MUTATION_CASES = [
    ("assay_id", "any", []),
    ("library_spec", 3, [("readable", None)]),
    ("seqspec_version", "0.2.0", [("version", None)]),
    ("modalities", ["rna", "rna"], [("unique_modalities", None)]),
    ("modalities", ["rna", "atac"], [("modality_has_region", None)]),
    (
        "modalities",
        None,
        [("modalities_given", None), ("read_modality", "1"), ("read_modality", "2")],
    ),
    (
        "modalities",
        [],
        [("region_is_modality", "1"), ("read_modality", "1"), ("read_modality", "2")],
    ),
    ("modalities", "rna", [("well_typed", None)]),
    ("library_spec 0 sequence", "ACGNXN", [("joined_sequence", "1")]),
    (
        "library_spec 0 sequence",
        "ACGNNXX",
        [("joined_sequence", "1"), ("sequence_length", "1")],
    ),
    ("library_spec 0 max_len", 7, [("sub_region_lengths", "1")]),
    ("library_spec 0 sequence_type", "fixed", [("joined_has_regions", "1")]),
    (
        "library_spec 0 regions 0 sequence_type",
        "random",
        [("placeholder_sequence", "1.1")],
    ),
    ("library_spec 0 regions 0 sequence_type", "odd", [("sequence_type_known", "1.1")]),
    ("library_spec 0 regions 1 onlist", None, [("onlist_given", "1.2")]),
    ("library_spec 0 regions 1 onlist filename", "absent", [("onlist_exists", "1.2")]),
    ("library_spec 0 regions 2 region_id", "barcode", [("unique_region_ids", "1.2")]),
    ("library_spec 0 regions 2 region_id", None, [("region_id_given", "1.3")]),
    ("sequence_spec 0 read_id", None, [("read_id_given", "1")]),
    ("sequence_spec 1 read_id", "r1", [("unique_read_ids", "1")]),
    ("sequence_spec 1 strand", "pos", [("unique_primer_strand", "1")]),
    ("sequence_spec 1 strand", "+", [("read_strand", "2")]),
    ("sequence_spec 1 primer_id", "absent", [("read_primer", "2")]),
    ("sequence_spec 1 min_len", 4, [("length_range", "2")]),
]


def test_each_standard_rule_detects_its_violation(spark):
    documents, expected = [], []
    for file_id, (field_path, value, violations) in enumerate(MUTATION_CASES, 1):
        document = node = make_valid_spec()
        *parent_keys, leaf_key = (
            int(key) if key.isdigit() else key for key in field_path.split()
        )
        for key in parent_keys:
            node = node[key]
        node[leaf_key] = value
        documents.append(
            (json.dumps(document, indent=1).splitlines(), SEQSPEC_METADATA)
        )
        expected += [(file_id, *violation) for violation in violations]
    files = staged(spark, *documents)
    violations_df = spec_standard.check_documents(
        specs.Specs(files), files.files.select("file_path")
    )
    assert_same_rows(violations_df.select("file_id", "rule_name", "path"), expected)


def test_full_check_includes_basic_rules(sample, sample_result):
    violations = sample_result("spec_full_check").to_pylist()
    basic_rules = ("readable", "version", "sequence_length", "onlist_exists")
    invalid_ids = {
        row[0]
        for row in brute_force.spec_file_check(InMemoryTables(sample))
        if row[1] != "valid"
    }
    assert {
        row["file_id"] for row in violations if row["rule_name"] in basic_rules
    } == invalid_ids


def test_deeply_nested_documents_do_not_fail_or_crash_worker(spark):
    nested_yaml = "library_spec: " + "[{regions: " * 1500 + "[]" + "}]" * 1500
    documents = specs.Specs(
        staged(
            spark,
            ([nested_yaml], SEQSPEC_METADATA),
            (["[" * 20_000], SEQSPEC_METADATA),
            ([], SEQSPEC_METADATA),
        )
    )
    assert specs.regions(documents).count() == 1500
    assert_same_rows(specs.unreadable(documents).select("file_id"), [(2,), (3,)])


def test_parse_error_for_long_non_spec_file_is_independent_of_block_size(spark):
    non_spec_samples = (
        ["@read", "ACGT", "+", "FFFF"],
        [">a", "ACGT"],
        ["a\tb"],
        ["- item"],
        ["a: 1", "b"],
    )
    files = staged(
        spark, *((lines * 20, SEQSPEC_METADATA) for lines in non_spec_samples)
    )
    parse_errors = specs.unreadable(specs.Specs(files)).collect()
    assert len(parse_errors) == len(non_spec_samples)
    with settings(spark, LARGE_INPUT_CONF):
        assert_same_rows(specs.unreadable(specs.Specs(files)), parse_errors)


def make_nested_alias_yaml(levels, innermost="region_id: x"):
    lines = [
        f"r{n + 1}: &r{n + 1} {{regions: [{f'*r{n}, ' * 10}]}}" for n in range(levels)
    ]
    return "\n".join(
        [f"r0: &r0 {{{innermost}}}", *lines, f"library_spec: [*r{levels}]"]
    )


def test_aliased_regions_expand_to_one_row_each(spark):
    texts = make_nested_alias_yaml(6), make_nested_alias_yaml(30)
    documents = specs.Specs(
        staged(spark, *((text.split("\n"), SEQSPEC_METADATA) for text in texts))
    )
    assert (
        specs.regions(documents).select("region_path").distinct().count() == 1_111_111
    )
    assert specs.unreadable(documents).isEmpty()
    assert [
        row.file_id for row in specs.get_quarantined_documents(documents).collect()
    ] == [2]


def make_random_aliased_spec(seed):
    """Build a spec whose randomly shared regions, region lists and reads dump as YAML aliases."""
    rng = random.Random(seed)
    regions = []
    region_lists = [[]]
    for i in range(6):
        region = dict(region_id=f"r{i}", sequence="A" * i, min_len=1, max_len=3)
        regions.append(region | {"regions": rng.choice(region_lists)})
        region_lists.append(rng.choices(regions, k=rng.randint(1, 3)))
    reads = rng.choices(
        [dict(read_id=name, modality="r5", primer_id="r0") for name in "ab"], k=3
    )
    return make_valid_spec() | dict(
        library_spec=region_lists[-1] + region_lists[-2],
        modalities=["r5", None, None],
        sequence_spec=reads,
    )


def test_aliased_and_expanded_specs_give_same_results(spark):
    def compute_results(serialize):
        spec_lines = [
            serialize(make_random_aliased_spec(seed)).splitlines() for seed in range(12)
        ]
        files = staged(spark, *((lines, SEQSPEC_METADATA) for lines in spec_lines))
        documents = specs.Specs(files)
        paths_df = files.files.select("file_path")
        check_dfs = specs.check_files(documents, paths_df), spec_reads.find_read_errors(
            documents, paths_df
        )
        return specs.regions(documents), *check_dfs

    assert "*id001" in yaml.dump(make_random_aliased_spec(0))
    for aliased_df, expanded_df in zip(
        compute_results(yaml.dump), compute_results(json.dumps)
    ):
        assert_same_rows(aliased_df, expanded_df)


def test_adversarial_documents_do_not_abort_run_and_unused_values_are_ignored(
    spark, tmp_path
):
    valid_cases = {
        "overflow": "note: 1" + ":1" * 200 + ".0",
        "long_integer": "note: " + "9" * 5000,
        "odd_date": "date: 2024-02-30",
        "list_key": "? [1, 2]\n: x",
        "mistagged": "a: !!int x\nb: !!bool x",
        "aliases": make_nested_alias_yaml(5),
        "endless_aliases": make_nested_alias_yaml(30),
        "padded_integer": "library_spec: [{min_len: " + "0" * 5000 + "1}]",
        "aliased_reads": f"x: &r {{read_id: {'r' * 50_000}}}\nsequence_spec: [{'*r,' * 50_000}]",
    }
    invalid_cases = {
        "typed_overflow": "library_spec: [{min_len: 1" + ":1" * 200 + ".0}]",
        "endless_errors": make_nested_alias_yaml(
            30, "sequence: A, min_len: 2, max_len: 2"
        ),
        "circle": "library_spec: &top [{regions: *top}]",
    }
    uploads = {
        name: (packed(f"seqspec_version: 0.3.0\n{text}"), SEQSPEC_METADATA)
        for name, text in (valid_cases | invalid_cases).items()
    }
    results_df = validate_pending_files(
        spark, write_tables(tmp_path, **make_upload_tables(**uploads))
    )
    expected = [(name, ["seqspec_error"] * (name in invalid_cases)) for name in uploads]
    assert_same_rows(results_df.select("uuid", "error_keys"), expected)


def test_payload_contains_rule_errors_as_list(sample_result):
    payloads = map(json.loads, sample_result("patch_payloads")["payload"].to_pylist())
    details = [
        json.loads(payload.get("validation_error_detail", "{}")) for payload in payloads
    ]
    error_lists = [
        value
        for value in (d.get("seqspec_error") for d in details)
        if isinstance(value, list)
    ]
    assert error_lists and list(error_lists[0][0]) == [
        "error_type",
        "error_message",
        "error_object",
    ]


def test_primer_violations_appear_in_both_read_and_document_reports(sample_result):
    def get_failing_document_ids(query, rule):
        rows = sample_result(query).to_pylist()
        return {row["document_id"] for row in rows if row["rule_name"] == rule}

    primer_error_doc_ids = get_failing_document_ids("spec_read_errors", "primer")
    assert (
        set()
        < primer_error_doc_ids
        <= get_failing_document_ids("spec_document_findings", "read_primer")
    )


def test_error_detail_includes_version(spark):
    files = staged(spark, (["seqspec_version: 0.2.0"], SEQSPEC_METADATA))
    verdict = specs.check_files(
        specs.Specs(files), files.files.select("file_path")
    ).first()
    assert (
        verdict.detail
        == "The seqspec file version is 0.2.0, while version 0.3.0 is required."
    )


def test_tags_are_ignored_and_never_executed():
    lines = [
        "a: !!python/object/apply:os.getpid []",
        "b: !Length 5",
        "c: !!str 5",
        "d: !Name '5'",
    ]
    assert load_plain_yaml(["\n".join(lines)], set("abcd")) == {
        "a": [],
        "b": 5,
        "c": "5",
        "d": "5",
    }


@pytest.mark.parametrize(
    "line", ["<<: 3", "a: \x07", "a: *b", "a: [1", "a: 1\n---\nb: 2"]
)
def test_invalid_yaml_raises_value_error(line):
    with pytest.raises(ValueError):
        load_plain_yaml([line], {"a"})
