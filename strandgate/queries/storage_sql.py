"""DuckDB reference SQL for testing the storage audits that don't require decompression."""

_STORED = """file_catalog JOIN stored_objects
    ON object_path = replace(s3_uri, 's3://', '/') AND octet_length(object_bytes) > 0"""

MD5_MISMATCHES_SQL = f"""
SELECT uuid, md5sum AS submitted_md5sum, md5(object_bytes) AS calculated_md5sum,
       'original md5sum ' || coalesce(md5sum, 'None')
           || ' does not match newly calculated md5sum ' || calculated_md5sum || '.' AS message
FROM {_STORED}
WHERE md5sum IS DISTINCT FROM md5(object_bytes)
"""

GZIP_POLICY_ERRORS_SQL = f"""
SELECT uuid, file_format, starts_with(hex(object_bytes), '1F8B') AS is_gzipped,
       file_format || ' file should ' || if(is_gzipped, 'not ', '') || 'be gzipped' AS message
FROM {_STORED}
WHERE file_format NOT IN ('cram', 'crai') AND is_gzipped <> (file_format IN (
    'bam', 'bed', 'bedpe', 'csfasta', 'csqual', 'csv', 'dat', 'fasta', 'fastq', 'gaf', 'gds',
    'gff', 'gtf', 'mtx', 'obo', 'owl', 'tagAlign', 'tar', 'tbi', 'tsv', 'txt', 'vcf', 'wig',
    'xml', 'yaml'))
"""

STORAGE_RECONCILIATION_SQL = """
WITH claims AS (
    SELECT *, replace(s3_uri, 's3://', '/') AS object_path
    FROM file_catalog WHERE s3_uri IS NOT NULL
)
SELECT object_path, count(uuid) AS entry_count,
       count(*) FILTER (upload_status = 'pending') AS pending_count,
       max(octet_length(object_bytes)) AS file_size,
       CASE WHEN file_size IS NULL THEN 'missing' WHEN entry_count = 0 THEN 'unclaimed'
            WHEN file_size = 0 THEN 'empty' WHEN entry_count > 1 THEN 'shared'
            ELSE 'ok' END AS finding
FROM claims FULL JOIN stored_objects USING (object_path)
GROUP BY object_path
"""
