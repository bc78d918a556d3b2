"""Reader for the catalog service's JSON search results, which list entries under '@graph'."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from strandgate.sources.output import Output

# The fields requested from the catalog service for validation.
_ENTRY_SCHEMA = """STRUCT<uuid: STRING, upload_status: STRING, md5sum: STRING, file_format: STRING,
    file_format_type: STRING, s3_uri: STRING, assembly: STRING, content_type: STRING,
    validate_onlist_files: BOOLEAN, reference_files: ARRAY<STRING>>"""


def read_search_results(
    spark: SparkSession, folder: str, json_lines: bool = False
) -> DataFrame:
    """Read the JSON documents in a folder into one typed row per catalog entry.

    Each file holds one document, or one per line if ``json_lines`` is set. A malformed document
    fails the read, because skipping it would silently lose its entries.
    """
    documents = spark.read.schema(f"`@graph` ARRAY<{_ENTRY_SCHEMA}>").json(
        folder, multiLine=not json_lines, mode="FAILFAST", recursiveFileLookup=True
    )
    return documents.selectExpr("inline(`@graph`)").withColumn(
        "validate_onlist_files", expr("coalesce(validate_onlist_files, true)")
    )


def load_search_results(
    folder: str, output: Output, json_lines: bool = False
) -> DataFrame:
    """Publish the entries of a folder of search results as the typed table ``catalog``."""
    output.publish({"catalog": read_search_results(output.spark, folder, json_lines)})
    return output.read("catalog")
