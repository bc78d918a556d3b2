"""Small sequence and interval test cases with known results. Invalid lines are synthetic."""

from bisect import bisect_left, bisect_right

from strandgate.operators import fastq, intervals, variants
from strandgate.operators.genome import Genome
from strandgate.plans.loads import load_intervals
from strandgate.plans.resources import prepare_genomes
from strandgate.sources import resource_files
from tests.brute_force import InMemoryTables, sequences
from tests.support import assert_same_rows, make_df, packed, staged, write_files

BED3_METADATA = {"file_format": "bed", "file_format_type": "bed3", "assembly": "GRCh38"}
CHROM_SIZES = [{"assembly": "GRCh38", "chrom": "chr1", "chrom_size": 100}]


def test_interval_error_messages(spark):
    files = staged(
        spark,
        (["chr1\t0\t100"], BED3_METADATA),
        (["chr1\t0\t5", "chrZ\t0\t5\r", "chr1"], BED3_METADATA),
        (["chr1\t0\t0101"], BED3_METADATA),
        ([], BED3_METADATA | {"assembly": None}),
        ([], BED3_METADATA | {"file_format_type": None}),
    )
    verdicts_df = intervals.check_files(
        files, make_df(spark, "chrom_sizes", CHROM_SIZES)
    )
    assert [row.message for row in verdicts_df.orderBy("file_id").collect()] == [
        None,
        "Error [file=/in/file2, line=2]: chrom chrZ not found [chrZ\t0\t5]",
        "Error [file=/in/file3, line=1]: bed->chromEnd[101] > chromSize[100] [chr1\t0\t0101]",
        "None is not a valid assembly. Valid assemblies: ['GRCh38', 'GRCm39']",
        "file_format: bed file_format_type: None combination not allowed.",
    ]


def test_invalid_intervals_are_quarantined_with_all_reasons(spark, output):
    files = staged(spark, (["chr1 0 5", "chrZ 5 5"], BED3_METADATA))
    load_result = load_intervals(
        files, make_df(spark, "chrom_sizes", CHROM_SIZES), output
    )
    assert_same_rows(
        load_result.rows(), [(1, 1, "GRCh38", "chr1", 0, 5, None, None, None, None)]
    )
    assert_same_rows(
        load_result.quarantine(),
        [(1, 2, "chrZ 5 5", ["chrom chrZ not found", "end 5 does not exceed start 5"])],
    )


def test_fastq_reports_length_mismatch_and_rounds_mean_half_up(spark):
    lines = ["@r", "A", "+", "!"] * 199 + ["@r", "AC", "+", "!"]
    verdict = fastq.check_files(
        staged(spark, (lines, {"file_format": "fastq"}))
    ).first()
    assert verdict.mean_read_length == 1.01
    assert verdict.message == (
        "Error [file=/in/file1, line=800]: quality and sequence differ in length"
    )


def test_read_length_quantiles_are_within_one_percent_rank_error(sample, sample_result):
    lengths = {
        file.file_id: sequences.get_read_lengths(file)
        for file in InMemoryTables(sample).of_format("fastq")
    }
    rows = sample_result("approx_read_length_quantiles").to_pylist()
    assert sorted(row["file_id"] for row in rows) == sorted(
        filter(lengths.get, lengths)
    )
    for file_id, count, *quantiles in map(dict.values, rows):
        assert count == len(lengths[file_id])
        for probability, length in zip((0.05, 0.5, 0.95), quantiles):
            ranks = range(
                bisect_left(lengths[file_id], length),
                bisect_right(lengths[file_id], length),
            )
            assert any(
                abs(rank + 1 - probability * count) <= 0.01 * count + 1
                for rank in ranks
            )


def test_validates_variants_against_genome_loaded_from_text_files(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {
            "genome.fa.gz": packed(">chrY remark\r\n" + "acgtACGTNN\r\n" * 200),
            "report.txt": b"# remark\r\nY\trole\tY\tkind\tGB.1\t=\tRS.1\tunit\t2000\tchrY\r\n",
        },
    )
    genome = Genome.from_lines(
        resource_files.read_genome_lines(spark, f"{folder}/genome.fa.gz", "GRCm39"),
        resource_files.read_assembly_report(spark, f"{folder}/report.txt", "GRCm39"),
    )
    alleles = [
        ("Y", 1, "A"),
        ("chrY", 511, "ACGT"),
        ("RS.1", 1991, "acgtacgtnn"),
        ("Y", 511, "ACGA"),
    ]
    lines = [f"{chrom}\t{pos}\t.\t{ref}\tT\t.\t.\t." for chrom, pos, ref in alleles]
    files = staged(spark, (lines, {"file_format": "vcf", "assembly": "GRCm39"}))
    assert_same_rows(
        variants.find_ref_mismatches(files, genome),
        [(1, 4, "mismatch", "ACGA", "ACGT")],
    )
    assert_same_rows(
        variants.check_files(files, genome),
        [(1, False, 4, 3, 75.0, "Number of matches: 3/4")],
    )


def test_prepare_genomes_skips_existing_assemblies(spark, output):
    def prepare(**genomes):
        lines = [
            dict(assembly=assembly, line_no=n, line_text=text)
            for assembly, bases in genomes.items()
            for n, text in enumerate([">chr1", bases], 1)
        ]
        sizes_df = make_df(spark, "chrom_sizes", CHROM_SIZES)
        index_df = prepare_genomes(
            make_df(spark, "genome_lines", lines), sizes_df, output
        )
        return index_df.select("assembly", "sequence_length", "size_agrees")

    prepare(GRCh38="A" * 100)
    expected = [("GRCh38", 100, True), ("GRCm39", 2, False)]
    assert_same_rows(prepare(GRCh38="C", GRCm39="GG"), expected)
    assert_same_rows(prepare(GRCm39="T"), expected)
    assert output.versions() == [1, 2]
