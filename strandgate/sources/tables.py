"""The input tables and their declared schemas."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from strandgate.sources.filesets import StagedFiles
from strandgate.sources.filesystem import Folder

SCHEMAS = {
    "file_catalog": """uuid STRING, accession STRING, status STRING, upload_status STRING,
        lab STRING, file_format STRING, file_format_type STRING, content_type STRING,
        assembly STRING, s3_uri STRING, md5sum STRING, content_md5sum STRING,
        validate_onlist_files BOOLEAN, reference_files ARRAY<STRING>, etag STRING,
        created_at TIMESTAMP""",
    "stored_objects": "object_path STRING, modified_at TIMESTAMP, object_bytes BINARY",
    "upload_credentials": "uuid STRING, issued_at TIMESTAMP, expiration STRING",
    "catalog_edits": """edit_id BIGINT, uuid STRING, edited_at TIMESTAMP, received_at TIMESTAMP,
        etag STRING, status STRING, upload_status STRING, md5sum STRING""",
    "staged_files": """file_id BIGINT, file_path STRING, file_format STRING,
        file_format_type STRING, content_type STRING, assembly STRING, schema_name STRING,
        max_errors INT, validate_onlist_files BOOLEAN""",
    "staged_lines": "file_id BIGINT, line_no BIGINT, line_text STRING",
    "staged_alignments": """file_id BIGINT, record_no BIGINT, read_name STRING, flag_bits INT,
        ref_id INT, pos BIGINT, mapq INT, cigar STRING""",
    "table_schemas": "schema_name STRING, descriptor_json STRING",
    "chrom_sizes": "assembly STRING, chrom STRING, chrom_size BIGINT",
    "assembly_report": """assembly STRING, sequence_name STRING, sequence_role STRING,
        genbank_accn STRING, refseq_accn STRING, ucsc_name STRING""",
    "genome_lines": "assembly STRING, line_no BIGINT, line_text STRING",
    "binary_uploads": """upload_id BIGINT, accession STRING, file_format STRING,
        file_format_type STRING, assembly STRING, reference_files ARRAY<STRING>,
        object_bytes BINARY""",
    "spec_documents": "document_id BIGINT, validate_onlist_files BOOLEAN, document_text STRING",
}


class Inputs:
    """Reads tables from a folder that stores each as a ``<name>.parquet`` file or directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def __contains__(self, name: str) -> bool:
        return Folder(self.spark, self.folder).has(f"{name}.parquet")

    def fingerprint(self, name: str) -> str:
        """Return a digest that changes whenever the table's files change."""
        files = Folder(self.spark, f"{self.folder}/{name}.parquet").files()
        return hashlib.sha256(repr(sorted(files)).encode()).hexdigest()[:32]

    def with_all_columns(self, name: str) -> DataFrame:
        """Read a table including any undeclared columns, for jobs that write a copy of it."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table's incoming Parquet files as a streaming DataFrame."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # File streams require a directory or glob; a glob also matches a single-file table.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def staged(self) -> StagedFiles:
        """Return the staged files with their lines."""
        return StagedFiles(self["staged_files"], self["staged_lines"])
