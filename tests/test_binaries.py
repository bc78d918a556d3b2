"""Tests for binary upload validation. All files, valid and corrupt, are synthetic."""

import hashlib

from strandgate.operators.catalog import get_pending_work_items
from strandgate.plans import binaries
from strandgate.plans.resources import Resources
from strandgate.plans.uploads import validate_uploads
from strandgate.sources.tables import Inputs
from strandgate.sources.tracks import BIGBED_MAGIC, BIGWIG_MAGIC
from tests.binary_files import (
    CRAM_EOF,
    build_bed_block,
    cram,
    build_signal_block,
    track,
)
from tests.brute_force import InMemoryTables, catalog
from tests.support import (
    assert_same_rows,
    bam,
    packed,
    make_upload_tables,
    write_tables,
)

CHROMS = [("chr1", 100), ("chr2", 50)]
BIGBED_METADATA = {
    "file_format": "bigBed",
    "file_format_type": "bed3+",
    "assembly": "GRCh38",
}
BIGWIG_METADATA = {"file_format": "bigWig", "assembly": "GRCh38"}
CRAM_METADATA = {"file_format": "cram", "reference_files": ["/reference-files/genome/"]}
CHR1_MD5 = hashlib.md5(b"ACGTAC").hexdigest()
SAM_HEADER = f"@HD\tVN:1.6\n@SQ\tSN:chr1\tLN:6\tM5:{CHR1_MD5}\n@SQ\tSN:alt\tLN:9\n"
GENOME_UPLOAD = (
    packed(">chr1\nacgt\nAC\n"),
    {"file_format": "fasta", "upload_status": "validated"},
)
ROWS = [(0, 0, 10, "a name\t5"), (1, 40, 50, "")]


def prepare_inputs(spark, folder, **uploads):
    sizes = [
        dict(assembly="GRCh38", chrom=name, chrom_size=size) for name, size in CHROMS
    ]
    inputs = Inputs(
        spark, write_tables(folder, chrom_sizes=sizes, **make_upload_tables(**uploads))
    )
    return (
        inputs,
        get_pending_work_items(inputs["file_catalog"]),
        inputs["stored_objects"],
    )


def test_tracks_are_decoded_and_validated_against_interval_rules(spark, tmp_path):
    valid_bigbed = track(BIGBED_MAGIC, CHROMS, [build_bed_block(ROWS)] * 2)
    signal_blocks = [
        build_signal_block(1, [(0, 5, 1.5)]),
        build_signal_block(2, [(5, 2.0), (90, 1e-9)], span=10),
    ]
    out_of_bounds_block = build_signal_block(3, [(1.0,)] * 3, first=60, step=20, span=5)
    interact_fields = "n\t0\t0.5\t.\t0\tchr1\t0\t5\tits name\t+\tchr2\t0\t5\t\t-"
    inputs, work_items, objects = prepare_inputs(
        spark,
        tmp_path,
        good=(valid_bigbed, BIGBED_METADATA),
        swapped=(
            track(BIGBED_MAGIC, CHROMS, [build_bed_block(ROWS, ">")], ">", False),
            BIGBED_METADATA,
        ),
        signal=(track(BIGWIG_MAGIC, CHROMS, signal_blocks), BIGWIG_METADATA),
        pairs=(
            track(
                BIGBED_MAGIC, CHROMS, [build_bed_block([(0, 0, 5, interact_fields)])]
            ),
            BIGWIG_METADATA | {"file_format": "bigInteract"},
        ),
        beyond=(
            track(BIGWIG_MAGIC, CHROMS, [*signal_blocks, out_of_bounds_block]),
            BIGWIG_METADATA,
        ),
        wide=(valid_bigbed, BIGBED_METADATA | {"file_format_type": "bed3"}),
        unnamed=(
            track(BIGBED_MAGIC, CHROMS[:1], [build_bed_block(ROWS)]),
            BIGBED_METADATA,
        ),
        foreign=(track(BIGBED_MAGIC, [("chr1", 99)], []), BIGBED_METADATA),
        cut=(valid_bigbed[:-9], BIGBED_METADATA),
        bad_block=(
            track(BIGBED_MAGIC, CHROMS, [build_bed_block(ROWS)[:-1]]),
            BIGBED_METADATA,
        ),
        other_type=(valid_bigbed, BIGWIG_METADATA),
        no_assembly=(valid_bigbed, BIGBED_METADATA | {"assembly": None}),
    )
    results = binaries.check_tracks(work_items, objects, inputs["chrom_sizes"])
    assert_same_rows(
        results.drop("message"),
        [
            ("good", True, None, 4),
            ("swapped", True, None, 2),
            ("signal", True, None, 3),
            ("pairs", True, None, 1),
            ("beyond", False, "beyond_end", 6),
            ("wide", False, "field_count", 4),
            ("unnamed", False, "structure", None),
            ("foreign", False, "chrom_size", 0),
            ("cut", False, "structure", None),
            ("bad_block", False, "structure", None),
            ("other_type", False, "structure", None),
            ("no_assembly", False, "assembly", 4),
        ],
    )
    assert (
        "line=6]: bed->chromEnd[105]"
        in results.where("uuid = 'beyond'").first().message
    )


def test_cram_check_detects_container_errors_without_reporting_unread_records_as_sorted(
    spark, tmp_path
):
    valid_cram = cram(
        SAM_HEADER, [(0, 1, 10_000), (0, 1, 7), (0, 3, 20_000), (-1, 0, 3)]
    )
    inputs, work_items, objects = prepare_inputs(
        spark,
        tmp_path,
        genome=GENOME_UPLOAD,
        good=(valid_cram, CRAM_METADATA),
        no_reads=(cram(SAM_HEADER, []), CRAM_METADATA),
        unsorted=(cram(SAM_HEADER, [(0, 3, 1), (0, 2, 1)]), CRAM_METADATA),
        other_bases=(cram("@SQ\tSN:chr1\tLN:6\tM5:0\n", []), CRAM_METADATA),
        absent_target=(cram(SAM_HEADER, [(1, 1, 1)]), CRAM_METADATA),
        mixed=(cram("@SQ\tSN:alt\tLN:9\n", [(-2, 0, 12)]), CRAM_METADATA),
        no_targets=(cram("@HD\tVN:1.6\n", []), CRAM_METADATA),
        no_end=(valid_cram.removesuffix(CRAM_EOF), CRAM_METADATA),
        flipped=(valid_cram.replace(b"records", b"recordz"), CRAM_METADATA),
        unlinked=(
            valid_cram,
            CRAM_METADATA | {"reference_files": ["/reference-files/absent/"]},
        ),
    )
    assert_same_rows(
        binaries.check_crams(work_items, objects, inputs["file_catalog"]).drop(
            "message"
        ),
        [
            ("good", "sound container", 30_010),
            ("no_reads", "sound container", 0),
            ("mixed", "reference unproven", 12),
            ("unsorted", "not sorted", 2),
            ("other_bases", "wrong reference", 0),
            ("absent_target", "wrong reference", 1),
            ("no_targets", "invalid", None),
            ("no_end", "invalid", None),
            ("flipped", "invalid", None),
            ("unlinked", "no reference", None),
        ],
    )


def test_validate_uploads_runs_binary_checks_when_enabled(spark, tmp_path):
    inputs, work_items, objects = prepare_inputs(
        spark,
        tmp_path,
        genome=GENOME_UPLOAD,
        reads=(cram(SAM_HEADER, [(0, 1, 5)]), CRAM_METADATA),
        noise=(b"noise", BIGWIG_METADATA),
    )
    resources = Resources(inputs, decode_binaries=True)
    results = validate_uploads(work_items, objects, resources, inputs["file_catalog"])
    assert_same_rows(
        results.select("uuid", "error_keys", "read_count"),
        [("reads", [], None), ("noise", ["validate_files"], None)],
    )


def test_detects_single_swapped_record_pair_in_large_bam(spark, tmp_path):
    coordinates = [(0, pos) for pos in range(50_000)]
    swapped = [
        *coordinates[:16383],
        coordinates[16384],
        coordinates[16383],
        *coordinates[16385:],
    ]
    _, work_items, objects = prepare_inputs(
        spark,
        tmp_path,
        good=(packed(bam(coordinates)), {"file_format": "bam"}),
        swapped=(packed(bam(swapped)), {"file_format": "bam"}),
    )
    assert_same_rows(
        binaries.check_bams(work_items, objects),
        [("good", "sorted", 50_000), ("swapped", "not sorted", None)],
    )


def test_rejects_all_undecodable_sample_tracks(sample, sample_result):
    data = InMemoryTables(sample)
    stored_entries = [
        entry
        for entry in catalog.get_work_entries(data)
        if catalog.path_of(entry) in catalog.storage(data)
    ]
    assert_same_rows(
        sample_result("stored_track_check").select(["uuid", "valid"]),
        [
            (entry.uuid, False)
            for entry in stored_entries
            if entry.file_format.startswith("big")
        ],
    )
