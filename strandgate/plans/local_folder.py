"""Jobs that run on a folder of files without a catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from strandgate.operators.catalog import ARGUMENT_PROBLEM
from strandgate.plans.resources import Resources
from strandgate.plans.uploads import FILE_METADATA_COLUMNS, validate_uploads
from strandgate.scaling.joins import Lookup
from strandgate.sources.folder import list_folder
from strandgate.sources.objects import unpack_as
from strandgate.sources.output import Output, TableSpec

TEXT_EXTENSIONS = ("tsv", "csv", "bed", "bedpe", "fasta", "fastq", "vcf", "yaml", "txt")

# Schema of the per-file validation arguments. Here reference_files holds object paths.
ARGUMENT_TYPES = {
    "uuid": "STRING",
    "object_path": "STRING",
    "file_format": "STRING",
    "file_format_type": "STRING",
    "content_type": "STRING",
    "assembly": "STRING",
    "md5sum": "STRING",
    "schema_name": "STRING",
    "max_errors": "INT",
    "validate_onlist_files": "BOOLEAN",
    "reference_files": "ARRAY<STRING>",
}

_FACT_LINES = ", ".join(
    f"concat('  {column}: ', {column})" for column in FILE_METADATA_COLUMNS
)
_REPORT = rf"""concat_ws('\n',
    concat(object_path, ': ', upload_status),
    'Facts:', {_FACT_LINES},
    IF(size(errors) > 0, 'Errors:', NULL),
    transform(error_keys, key -> concat('  ', key, ': ', errors[key])))"""


def scan_lines(spark: SparkSession, folder: str, output: Output) -> DataFrame:
    """Read a folder's plain and gzipped text files as numbered lines.

    Files are selected by extension, but compression is detected from their content. Files that
    cannot be read completely produce no lines and are published to ``quarantine``. Each line
    becomes one row. line_text is null only if the line exceeds Spark's 2 GB row limit; its text
    is then published to ``line_pieces``, to be reassembled in chars_before order.
    """
    is_text = rf"object_path RLIKE r'\.({'|'.join(TEXT_EXTENSIONS)})(\.gz)?\z'"
    files = list_folder(spark, folder).where(is_text)
    unpacked = unpack_as(files, "text")
    reason_expr = """CASE WHEN gzip_state IS NULL THEN 'vanished after it was listed'
        WHEN gzip_state = 'broken' THEN 'damaged gzip' END AS reason"""
    summaries = files.select("object_path").join(
        unpacked.summaries.table, "object_path", "left"
    )
    unreadable_files = summaries.selectExpr("object_path", reason_expr).where(
        "reason IS NOT NULL"
    )
    quarantined = Lookup.computed(unreadable_files, "object_path")
    line_pieces = quarantined.join(unpacked.unheld_pieces(), "chars_before", "anti")
    output.publish({"quarantine": quarantined.table, "line_pieces": line_pieces})
    return quarantined.join(unpacked.whole_lines(), "line_no", "anti")


def read_arguments(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines arguments with the ``ARGUMENT_TYPES`` schema; uuid defaults to the path."""
    schema = ", ".join(
        f"{name} {sql_type}" for name, sql_type in ARGUMENT_TYPES.items()
    )
    normalized_path = "concat('/', trim(LEADING '/' FROM object_path))"
    return spark.read.json(path, schema, mode="FAILFAST").withColumns(
        {"uuid": expr("nvl(uuid, object_path)"), "object_path": expr(normalized_path)}
    )


def validate_folder(
    folder: str, arguments: DataFrame, resources: Resources, output: Output
) -> DataFrame:
    """Run ``validate_files`` on all files under a folder, with object_path relative to it."""
    return validate_files(
        list_folder(arguments.sparkSession, folder), arguments, resources, output
    )


def validate_files(
    files: DataFrame,
    arguments: DataFrame,
    resources: Resources,
    output: Output,
    known_paths: DataFrame | None = None,
) -> DataFrame:
    """Validate each file against its row in ``arguments`` and return one outcome per row.

    Rows with incomplete arguments are rejected as 'bad arguments' before any file is read, with
    the reason in ``problem``. Publishes ``outcomes`` and plain-text ``reports`` for the files found.
    """
    arguments = arguments.selectExpr("*", f"{ARGUMENT_PROBLEM} AS problem")
    results = validate_uploads(
        arguments.where("problem IS NULL"), files, resources, None, known_paths
    )
    outcomes = (
        arguments.select("uuid", "object_path", "problem")
        .join(results, "uuid", "left")
        .selectExpr(
            "uuid",
            "object_path",
            "nvl(upload_status, 'bad arguments') AS outcome",
            "problem",
            "error_keys",
            *FILE_METADATA_COLUMNS,
            "errors",
            f"nvl2(file_size, {_REPORT}, NULL) AS report",
        )
    )
    reports = outcomes.where("file_size IS NOT NULL").selectExpr("report AS value")
    output.publish({"outcomes": outcomes, "reports": TableSpec(reports, format="text")})
    return output.read("outcomes")
