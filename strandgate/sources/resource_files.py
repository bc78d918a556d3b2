"""Load lookup tables from the text files distributed by genome archives."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, lit, struct

from strandgate.functions.text import strip_trailing_cr
from strandgate.sources.folder import read_single_file
from strandgate.sources.objects import unpack_as

# The ten columns of an NCBI assembly report.
_ASSEMBLY_REPORT_SCHEMA = """sequence_name STRING, sequence_role STRING, molecule STRING, molecule_type STRING,
    genbank_accn STRING, relationship STRING, refseq_accn STRING, assembly_unit STRING,
    sequence_length STRING, ucsc_name STRING"""


def build_schema_table(
    spark: SparkSession, descriptors: Mapping[str, dict]
) -> DataFrame:
    """Build the table_schemas table from descriptors keyed by schema name."""
    rows = [
        struct(
            lit(name).alias("schema_name"),
            lit(json.dumps(descriptor)).alias("descriptor_json"),
        )
        for name, descriptor in descriptors.items()
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*rows)))


def _read_assembly_tsv(
    spark: SparkSession, path: str, schema: str, assembly: str
) -> DataFrame:
    df = spark.read.csv(path, schema, sep="\t", quote="", comment="#", mode="FAILFAST")
    return df.select(lit(assembly).alias("assembly"), "*")


def read_chrom_sizes(spark: SparkSession, path: str, assembly: str) -> DataFrame:
    """Read the chrom_sizes table from a two-column file of chromosome names and lengths."""
    return _read_assembly_tsv(spark, path, "chrom STRING, chrom_size BIGINT", assembly)


def read_assembly_report(spark: SparkSession, path: str, assembly: str) -> DataFrame:
    """Read the assembly_report table from an NCBI assembly report."""
    return _read_assembly_tsv(spark, path, _ASSEMBLY_REPORT_SCHEMA, assembly).select(
        "assembly",
        "sequence_name",
        "sequence_role",
        "genbank_accn",
        "refseq_accn",
        "ucsc_name",
    )


def read_genome_lines(spark: SparkSession, path: str, assembly: str) -> DataFrame:
    """Read the genome_lines table from a plain or gzipped FASTA file."""
    unpacked = unpack_as(read_single_file(spark, path), "text")
    summary = unpacked.summaries.table.first()
    if summary.gzip_state == "broken" or summary.decode_error:
        raise ValueError(f"{path} is damaged")
    return unpacked.whole_lines().select(
        lit(assembly).alias("assembly"),
        "line_no",
        expr(f"{strip_trailing_cr('line_text')} AS line_text"),
    )
