"""Validate guide library spacers against the reference genome at their declared coordinates."""

from pyspark.sql import DataFrame

from strandgate import formats
from strandgate.functions.sql import exprs, is_in
from strandgate.functions.text import ascii_upper, reverse_complement
from strandgate.operators.genome import Genome
from strandgate.scaling.joins import Lookup


def check_spacers(guides: DataFrame, files: DataFrame, genome: Genome) -> DataFrame:
    """Return an outcome per targeting row of typed ``guides`` whose file has a known assembly."""
    assemblies = files.where(is_in("assembly", formats.ASSEMBLIES)).select(
        "file_id", "assembly"
    )
    targeting = guides.where("targeting").withColumnRenamed("guide_chr", "chrom")
    targeting = Lookup(assemblies, "file_id").join(targeting, "row_number")
    forward_spacer = (
        f"IF(strand = '-', {reverse_complement('spacer')}, {ascii_upper('spacer')})"
    )
    queries = (
        genome.contigs.join(targeting, "file_id, row_number", "left")
        .selectExpr(
            "*",
            """CASE
                WHEN resolved_chrom IS NULL THEN 'unknown contig'
                WHEN (guide_start >= 0 AND guide_start < guide_end
                    AND guide_end <= sequence_length) IS NOT TRUE THEN 'bad range'
                WHEN NOT length(spacer) <=> guide_end - guide_start THEN 'length differs'
            END AS obstacle""",
        )
        .selectExpr(
            "file_id",
            "row_number",
            "guide_id",
            "assembly",
            "obstacle",
            "IF(obstacle IS NULL, sequence_start + guide_start, NULL) AS offset",
            f"{forward_spacer} AS bases",
        )
    )
    return (
        genome.lay_over(queries, "file_id, row_number")
        .groupBy("file_id", "row_number", "guide_id", "obstacle")
        .agg(*exprs("bool_and(piece = genome_piece) AS is_equal"))
        .selectExpr(
            "file_id",
            "row_number",
            "guide_id",
            "nvl(obstacle, IF(is_equal, 'match', 'mismatch')) AS outcome",
        )
    )
