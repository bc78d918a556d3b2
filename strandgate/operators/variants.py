"""Parse VCF records and validate their reference alleles against the genome."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from strandgate import formats
from strandgate.functions.cells import is_number
from strandgate.functions.sql import array_of, exprs, matches, eval_once, is_in
from strandgate.functions.text import ascii_upper, format_nullable, strip_trailing_cr
from strandgate.operators.genome import Genome, concat_in_order
from strandgate.scaling.joins import Lookup, union_all
from strandgate.sources.filesets import FileSet
from strandgate.sources.long_lines import LINE_KEY, LongLines

_FIELDS, _REF_FIELD = 8, 4
_IS_VCF = "file_format = 'vcf'"
_IS_SUPPORTED = f"({is_in('assembly', formats.ASSEMBLIES)} IS TRUE)"
_IS_INVALID = "(error_type IS NOT NULL OR piece <> genome_piece)"


def _parse_records(files: FileSet, *file_columns: str) -> DataFrame:
    lines = files.where(_IS_VCF).lines(*file_columns)
    lines = lines.where(
        r"line_text NOT IN ('', '\r') AND NOT startswith(line_text, '#')"
    )
    # There can be thousands of genotype columns, so the limit leaves them unsplit.
    cells_expr = (
        rf"split({strip_trailing_cr('line_text')}, '\t', {_FIELDS + 1}) AS cells"
    )
    return _parse_fields(lines.selectExpr("*", cells_expr).drop("line_text"))


def _extract_alleles(files: FileSet, *file_columns: str) -> DataFrame:
    """Return the records to compare with the genome, with one row per fragment for long lines.

    Each row's ``ref_allele`` starts at ``ref_offset`` within a full allele of ``ref_length`` bases.
    """
    unsplit_records = _parse_records(files, *file_columns).selectExpr(
        "*", "0L AS ref_offset", "length(ref_allele) AS ref_length"
    )
    if (
        chunks := files.where(_IS_VCF).pieces("'tabs' AS dialect", *file_columns)
    ) is None:
        return unsplit_records
    long_lines = LongLines(chunks.where("line_start <> '#'"))
    first_chunks = chunks.where("chars_before = 0").select(*LINE_KEY, *file_columns)
    fixed_fields = _parse_fields(
        long_lines.heads(_FIELDS).join(first_chunks, list(LINE_KEY))
    )
    fixed_fields = Lookup.computed(
        fixed_fields.select(*LINE_KEY, *file_columns, "well_formed", "chrom", "pos"),
        *LINE_KEY,
    )
    fragments = (
        long_lines.fragments(_REF_FIELD)
        .where(f"field_number = {_REF_FIELD}")
        .selectExpr(
            *LINE_KEY,
            "fragment AS ref_allele",
            "offset AS ref_offset",
            "length AS ref_length",
        )
    )
    malformed = fixed_fields.table.where("NOT well_formed").selectExpr(
        "*", "0L AS ref_offset"
    )
    return union_all(
        unsplit_records,
        fixed_fields.where("well_formed").join(fragments, "ref_offset"),
        malformed,
    )


def _parse_fields(lines: DataFrame) -> DataFrame:
    passthrough_columns = lines.drop("cells").columns
    is_well_formed = f"""size(cells) >= {_FIELDS} AND get(cells, 0) <> '' AND get(cells, 3) <> ''
        AND {matches('get(cells, 1)', '(?=0*+[1-9])[0-9]{1,18}')}"""
    return lines.selectExpr(
        *passthrough_columns,
        f"{eval_once(f'IF({is_well_formed}, cells, NULL)')} AS cells",
    ).selectExpr(
        *passthrough_columns,
        "cells IS NOT NULL AS well_formed",
        "cells[0] AS chrom",
        "bigint(cells[1]) AS pos",
        "nullif(cells[2], '.') AS variant_id",
        "cells[3] AS ref_allele",
        "split(nullif(cells[4], '.'), ',') AS alt_alleles",
        f"IF({is_number('cells[5]')}, try_cast(cells[5] AS DOUBLE), NULL) AS qual",
        "nullif(cells[6], '.') AS filter_text",
        "nullif(cells[7], '.') AS info",
    )


def records(files: FileSet) -> DataFrame:
    """Return one typed row per data line, with null fields for malformed lines."""
    return _parse_records(files)


def compute_contig_usage(files: FileSet, genome: Genome) -> DataFrame:
    """Count records per file and contig name, and resolve each name to its reference sequence."""
    contig_counts = (
        _parse_records(files.where(_IS_SUPPORTED), "assembly")
        .where("well_formed")
        .groupBy("file_id", "assembly", "chrom")
        .agg(*exprs("count(*) AS variant_count"))
    )
    resolved = genome.contigs.join(contig_counts, "file_id", "left")
    return resolved.select("file_id", "chrom", "resolved_chrom", "variant_count")


def _join_to_genome(variants: DataFrame, genome: Genome) -> DataFrame:
    """Join each allele chunk to its genome bases, or set error_type if it cannot be compared."""
    resolved = genome.contigs.join(variants, "file_id, line_no", "left")
    alleles = resolved.selectExpr(
        "*",
        """CASE
            WHEN NOT well_formed THEN 'malformed'
            WHEN resolved_chrom IS NULL THEN 'unknown_contig'
            WHEN pos - 1 + ref_length > sequence_length THEN 'beyond_end'
        END AS error_type""",
    ).selectExpr(
        "file_id",
        "line_no",
        "assembly",
        "error_type",
        "ref_offset",
        "IF(error_type IS NULL, sequence_start + pos - 1 + ref_offset, NULL) AS offset",
        "ref_allele AS bases",
    )
    return (
        genome.lay_over(alleles, "file_id, line_no")
        .withColumnRenamed("piece", "as_written")
        .selectExpr("*", f"{ascii_upper('as_written')} AS piece")
    )


def find_ref_mismatches(files: FileSet, genome: Genome) -> DataFrame:
    """Return every record whose reference allele does not match the genome at its position."""
    variants = _extract_alleles(files.where(_IS_SUPPORTED), "assembly")
    return (
        _join_to_genome(variants, genome)
        .where(f"is_cut OR {_IS_INVALID}")
        .groupBy("file_id", "line_no", "error_type")
        .agg(
            *exprs(
                f"bool_or({_IS_INVALID}) AS is_faulty",
                f"{concat_in_order('ref_offset, piece_no', 'as_written')} AS ref_allele",
                f"{concat_in_order('ref_offset, piece_no', 'genome_piece')} AS genome_bases",
            )
        )
        .where("is_faulty")
        .selectExpr(
            "file_id",
            "line_no",
            "nvl(error_type, 'mismatch') AS error_type",
            "nullif(ref_allele, '') AS ref_allele",
            "nullif(genome_bases, '') AS genome_bases",
        )
    )


def _count_ref_matches(variants: DataFrame, genome: Genome) -> DataFrame:
    invalid_count = f"count(DISTINCT IF({_IS_INVALID}, line_no, NULL))"
    return (
        _join_to_genome(variants, genome)
        .groupBy("file_id", "assembly")
        .agg(
            *exprs(
                "count_if(piece_no = 0 AND ref_offset = 0) AS variants",
                f"{invalid_count} AS faulty",
            )
        )
        .selectExpr("file_id", "assembly", "variants", "variants - faulty AS matching")
    )


def check_files(
    files: FileSet, genome: Genome, assemblies: Sequence[str] = formats.ASSEMBLIES
) -> DataFrame:
    """Validate each VCF file and count the records that match its declared assembly."""
    is_supported = f"({is_in('assembly', assemblies)} IS TRUE)"
    match_counts = _count_ref_matches(
        _extract_alleles(files.where(is_supported), "assembly"), genome
    )
    return (
        files.files.where(_IS_VCF)
        .join(match_counts.drop("assembly"), "file_id", "left")
        .selectExpr(
            "file_id",
            f"{is_supported} AND variants <=> matching AS valid",
            f"IF({is_supported}, nvl(variants, 0), NULL) AS variant_count",
            f"IF({is_supported}, nvl(matching, 0), NULL) AS match_count",
            "100D * matching / variants AS match_percent",
            f"""CASE
                WHEN NOT {is_supported}
                    THEN concat('assembly ', {format_nullable('assembly')}, ' is not supported.')
                WHEN matching < variants THEN concat('Number of matches: ', matching, '/', variants)
            END AS message""",
        )
    )


def compute_assembly_fit(files: FileSet, genome: Genome) -> DataFrame:
    """Count the matching records of each VCF file against every candidate assembly."""
    assembly_expr = f"explode({array_of(formats.ASSEMBLIES)}) AS assembly"
    match_counts = _count_ref_matches(
        _extract_alleles(files).selectExpr("*", assembly_expr), genome
    )
    return (
        files.files.where(_IS_VCF)
        .selectExpr("file_id", "assembly AS declared")
        .selectExpr("*", assembly_expr)
        .join(match_counts, ["file_id", "assembly"], "left")
        .selectExpr(
            "file_id",
            "assembly AS candidate",
            "nvl(variants, 0) AS variant_count",
            "nvl(matching, 0) AS match_count",
            "assembly <=> declared AS is_declared",
            """(matching > 0 AND matching = max(matching) OVER (PARTITION BY file_id)) IS TRUE
                AS is_best""",
        )
    )
