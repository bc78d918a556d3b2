"""Helpers for building small inputs and comparing results."""

import gzip
import hashlib
import json
import struct
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strandgate.queries import all_queries
from strandgate.runtime import BLOCK_ROWS_SETTING, BROADCAST_BYTES_SETTING
from strandgate.sources.filesets import StagedFiles
from strandgate.sources.tables import SCHEMAS

BASE_TIMESTAMP = datetime(2025, 1, 1, tzinfo=UTC)

# Force small inputs through the large-input code paths: many blocks per file and no broadcasts.
LARGE_INPUT_CONF = {
    BLOCK_ROWS_SETTING: "5",
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class QueryResults:
    """Run named queries on one input folder in a dedicated Spark session and cache the results.

    Planning dominates the runtime of small queries, so several are run concurrently.
    """

    def __init__(self, spark, folder, session_conf=None):
        self.folder = folder
        self._session = spark.newSession()
        for key, value in (session_conf or {}).items():
            self._session.conf.set(key, value)
        self._pool = ThreadPoolExecutor(4)
        self._started = {}

    def start(self, names):
        for name in names:
            if name not in self._started:
                self._started[name] = self._pool.submit(self._run, all_queries()[name])
        return self

    def _run(self, query):
        return query(self._session, self.folder).toArrow()

    def __call__(self, name):
        return self.start([name])._started[name].result()


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_arrow_table(name, rows):
    """Build an Arrow table from dicts using the named input schema. Omitted columns are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def make_df(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows))


def schema_rows(descriptors):
    return [
        dict(schema_name=n, descriptor_json=json.dumps(d))
        for n, d in descriptors.items()
    ]


def write_tables(folder, **tables):
    """Write all input tables to the folder as Parquet. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def make_upload_tables(**uploads):
    """Build catalog and storage rows from name=(bytes, metadata). Uploads default to pending."""
    entries, objects = [], []
    for name, (content, metadata) in uploads.items():
        objects.append(
            dict(
                object_path=f"/bucket/{name}",
                modified_at=BASE_TIMESTAMP,
                object_bytes=content,
            )
        )
        entries.append(
            {
                "uuid": name,
                "accession": name,
                "status": "released",
                "upload_status": "pending",
                "s3_uri": f"s3://bucket/{name}",
                "md5sum": hashlib.md5(content).hexdigest(),
                "etag": "1",
                "created_at": BASE_TIMESTAMP,
                **metadata,
            }
        )
    return {"file_catalog": entries, "stored_objects": objects}


def write_files(folder, contents):
    for path, content in contents.items():
        target = Path(f"{folder}/{path}")
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content)
    return str(folder)


def staged(spark, *files):
    """Build StagedFiles from (lines, metadata) pairs, with file IDs starting at 1."""
    file_rows, line_rows = [], []
    for file_id, (lines, metadata) in enumerate(files, 1):
        file_rows.append(
            {"file_id": file_id, "file_path": f"/in/file{file_id}", **metadata}
        )
        line_rows += [
            dict(file_id=file_id, line_no=n, line_text=t)
            for n, t in enumerate(lines, 1)
        ]
    return StagedFiles(
        make_df(spark, "staged_files", file_rows),
        make_df(spark, "staged_lines", line_rows),
    )


def packed(content):
    return gzip.compress(
        content if isinstance(content, bytes) else content.encode(), mtime=0
    )


def bam(positions, targets=1):
    """Build uncompressed BAM content with one record per (ref_id, pos)."""
    reference = struct.pack("<i", 5) + b"chr1\0" + struct.pack("<i", 1000)
    header = (
        b"BAM\1"
        + struct.pack("<i", 3)
        + b"@HD"
        + struct.pack("<i", targets)
        + reference * targets
    )
    return header + b"".join(
        struct.pack("<iii28x", 36, *position) for position in positions
    )


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value.timestamp() if isinstance(value, datetime) else value


def to_row_multiset(result):
    """Convert a DataFrame, Arrow table or iterable of rows to a multiset of plain tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return Counter(map(_normalize_value, result))


def assert_same_rows(actual, expected):
    actual, expected = to_row_multiset(actual), to_row_multiset(expected)
    extra, missing = (
        sorted(rows, key=repr) for rows in (actual - expected, expected - actual)
    )
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} unexpected rows: {extra[:3]}; {len(missing)} lacking: {missing[:3]}"
        )
