"""Tests for validation with a custom rule profile. Uploads are synthetic."""

import json

from strandgate.cli import main
from strandgate.plans.resources import Resources
from strandgate.plans.staged import validate_staged
from strandgate.rules import RuleProfile
from strandgate.sources.tables import Inputs
from tests.support import (
    assert_same_rows,
    packed,
    schema_rows,
    staged,
    make_upload_tables,
    write_tables,
)

PEAK_METADATA = {"file_format": "bed", "file_format_type": "peak"}
PROFILE = {
    "gzip": {"txt": None, "bai": True, "fasta": False},
    "assemblies": [
        {"name": "own"},
        {"name": "part", "like": "GRCh38", "without_chroms": ["chrX"]},
    ],
    "layouts": [{**PEAK_METADATA, "standard": 3, "extra": 1, "uints": [4]}],
    "fasta_messages": {"1": "it's no FASTA"},
    "allow_extra_columns": False,
    "row_rules": [
        dict(
            name="odd",
            schema_name="n",
            field_name="n",
            reads=["n"],
            is_broken="n = '1'",
        )
    ],
}
CSV_METADATA = {"file_format": "csv", "content_type": "n"}


def make_vcf_upload(chrom, assembly):
    return packed(f"{chrom}\t1\t.\tA\tT\t.\t.\t.\n"), {
        "file_format": "vcf",
        "assembly": assembly,
    }


def write_inputs(folder):
    sequences = [("own", "chr1"), ("GRCh38", "chr1"), ("GRCh38", "chrX")]
    fasta_lines = [
        (assembly, text)
        for assembly, chrom in sequences
        for text in (f">{chrom}", "AC")
    ]
    numbered_lines = enumerate(fasta_lines, 1)
    return write_tables(
        folder,
        table_schemas=schema_rows({"n": {"fields": [{"name": "n"}]}}),
        chrom_sizes=[
            dict(assembly=a, chrom=chrom, chrom_size=2) for a, chrom in sequences
        ],
        genome_lines=[
            dict(assembly=a, line_no=n, line_text=t) for n, (a, t) in numbered_lines
        ],
        **make_upload_tables(
            notes=(b"plain", {"file_format": "txt"}),
            index=(b"plain", {"file_format": "bai"}),
            letters=(b"ACGT", {"file_format": "fasta"}),
            own_call=make_vcf_upload("chr1", "own"),
            part_call=make_vcf_upload("chr1", "part"),
            lost_call=make_vcf_upload("chrX", "part"),
            peaks=(packed("chr1\t0\t2\t7"), PEAK_METADATA | {"assembly": "part"}),
            bad_peaks=(packed("chr1\t0\t2\tx"), PEAK_METADATA | {"assembly": "own"}),
            even=(packed("n\n2"), CSV_METADATA),
            odd=(packed("n\n1"), CSV_METADATA),
            wide=(packed("n,m\n2,2"), CSV_METADATA),
        ),
    )


def test_rule_profile_applies_only_to_its_own_run(spark, tmp_path, output):
    (tmp_path / "rules.json").write_text(json.dumps(PROFILE))
    args = [
        "validate",
        "--input",
        write_inputs(tmp_path / "tables"),
        "--output",
        output.location,
    ]
    main([*args, "--rules", f"{tmp_path}/rules.json"])
    errors_df = output.read("errors")
    assert_same_rows(
        errors_df.select("uuid", "error_key"),
        [
            ("index", "gzip"),
            ("letters", "fasta_error"),
            ("lost_call", "vcf_error"),
            ("bad_peaks", "validate_files"),
            ("odd", "tabular_file_error"),
            ("wide", "tabular_file_error"),
        ],
    )
    assert errors_df.where("uuid = 'letters'").first().detail == "it's no FASTA"

    main(args)
    valid_df = output.read("verdicts").where("upload_status = 'validated'")
    assert {row.uuid for row in valid_df.collect()} == {"index", "even", "odd", "wide"}


def test_rule_profile_applies_to_staged_files(spark, tmp_path, output):
    inputs = Inputs(spark, write_inputs(tmp_path))
    files = staged(
        spark,
        (["chr1 0 2 7"], PEAK_METADATA | {"assembly": "own"}),
        (["n", "1"], CSV_METADATA),
    )
    resources = Resources(inputs, profile=RuleProfile.from_json(PROFILE))
    results_df = validate_staged(files, inputs["staged_alignments"], resources, output)
    assert_same_rows(
        results_df.select("file_id", "outcome"), [(1, "validated"), (2, "invalidated")]
    )
