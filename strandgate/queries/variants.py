"""Queries that index the reference genomes and validate staged VCF files against them."""

from pyspark.sql import DataFrame, SparkSession

from strandgate.operators import variants
from strandgate.plans.resources import Resources, prepare_genomes
from strandgate.sources.output import Output
from strandgate.sources.tables import Inputs


def reference_genome_index(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare the reference genomes for lookup by position and return their sequence index."""
    inputs = Inputs(spark, folder)
    output = Output.fresh(spark, "genomes")
    index = prepare_genomes(inputs["genome_lines"], inputs["chrom_sizes"], output)
    return index.drop("sequence_start")


def vcf_records(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the VCF files into typed records, flagging malformed lines."""
    return variants.records(Inputs(spark, folder).staged())


def vcf_contig_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each contig name used in a VCF file to its reference sequence."""
    inputs = Inputs(spark, folder)
    return variants.compute_contig_usage(inputs.staged(), Resources(inputs).genome)


def vcf_ref_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the variants whose reference allele does not match the genome at their position."""
    inputs = Inputs(spark, folder)
    return variants.find_ref_mismatches(inputs.staged(), Resources(inputs).genome)


def vcf_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each VCF file against the reference genome of its declared assembly."""
    inputs = Inputs(spark, folder)
    return variants.check_files(inputs.staged(), Resources(inputs).genome)


def score_vcf_assemblies(spark: SparkSession, folder: str) -> DataFrame:
    """Score each VCF file against each genome to infer the assembly it was called against."""
    inputs = Inputs(spark, folder)
    return variants.compute_assembly_fit(inputs.staged(), Resources(inputs).genome)
