"""DuckDB reference SQL for the streaming jobs, used for expected final results in tests."""

from strandgate.queries.catalog_sql import CATALOG_MERGE_EDITS_SQL
from strandgate.queries.intervals_sql import WITH_FAULTS
from strandgate.queries.sequences_sql import FASTQ_RECORDS_SQL

STREAM_DAILY_ARRIVALS_SQL = """
WITH sized AS (
    SELECT octet_length(object_bytes) AS size,
           floor((epoch(modified_at) - (4 * 60 + 20) * 60) / 86400) + 1 AS run_day
    FROM stored_objects
)
SELECT to_timestamp(run_day * 86400 + (4 * 60 + 20) * 60) AS run_at, count(*) AS object_count,
       sum(size)::BIGINT AS total_bytes, max(size) AS largest_bytes,
       count(*) FILTER (size = 0) AS empty_count
FROM sized GROUP BY run_day
"""

STREAM_CATALOG_UPSERT_SQL = f"""
SELECT uuid, etag, status, upload_status, md5sum FROM ({CATALOG_MERGE_EDITS_SQL})
"""

STREAM_FASTQ_STATS_SQL = f"""
SELECT file_id, count(*) AS read_count, min(length(bases)) AS minimum_read_length,
       max(length(bases)) AS maximum_read_length,
       (200 * sum(length(bases)) + count(*)) // (2 * count(*)) / 100 AS mean_read_length,
       count(*) FILTER (length(bases) <> length(quality)) AS quality_mismatches
FROM ({FASTQ_RECORDS_SQL}) WHERE bases IS NOT NULL GROUP BY file_id
"""

STREAM_INTERVAL_ERRORS_SQL = f"""{WITH_FAULTS}
SELECT file_id, line_no, field_number, error_type, line_text
FROM faults JOIN staged_lines USING (file_id, line_no)
QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY field_number, error_type) = 1
"""
