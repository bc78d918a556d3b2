"""DuckDB reference SQL for the catalog queries, used for expected results in tests."""

PENDING_FILE_COUNT_SQL = """
SELECT count(*) AS number_of_files_pending, count(*) > 0 AS files_pending
FROM file_catalog WHERE upload_status = 'pending'
"""

PENDING_WORK_LIST_SQL = """
SELECT uuid, replace(s3_uri, 's3://', '/') AS object_path, md5sum, file_format, file_format_type,
       content_type, assembly, coalesce(validate_onlist_files, true) AS validate_onlist_files,
       reference_files, etag
FROM file_catalog
WHERE upload_status = 'pending' AND s3_uri IS NOT NULL AND file_format IS NOT NULL
"""

METADATA_RULE_ERRORS_SQL = """
WITH entries AS (
    SELECT *, file_format IN ('bed', 'bedpe', 'bigBed', 'bigWig', 'bigInteract') AS is_interval
    FROM file_catalog
), judged AS (
    SELECT uuid, unnest([
        if(s3_uri IS NULL, 'missing_s3_uri', NULL),
        if(file_format IS NULL, 'missing_file_format', NULL),
        if(md5sum IS NULL, 'missing_md5sum', NULL),
        if(is_interval OR file_format = 'vcf', CASE
            WHEN assembly IS NULL THEN 'missing_assembly'
            WHEN assembly NOT IN ('GRCh38', 'GRCm39') THEN 'unknown_assembly' END, NULL),
        CASE WHEN file_format_type IS NULL
                THEN if(file_format IN ('bed', 'bigBed'), 'missing_format_type', NULL)
            WHEN file_format = 'bigBed' AND file_format_type IN ('bed3', 'bed3+') THEN NULL
            WHEN file_format = 'bed' AND file_format_type IN ('bed3', 'bed3+', 'bed5', 'bed6',
                'bed6+', 'bed9', 'bed9+', 'bed12', 'bedGraph', 'mpra_starr') THEN NULL
            WHEN is_interval THEN 'format_pair' END,
        if(file_format = 'cram' AND coalesce(len(reference_files), 0) = 0,
            'missing_reference_files', NULL)
    ]) AS rule_name, accession
    FROM entries
)
SELECT * FROM judged WHERE rule_name IS NOT NULL
"""

CREDENTIAL_EXPIRY_GATE_SQL = r"""
WITH expiries AS (
    SELECT uuid, max(try_cast(expiration AS TIMESTAMPTZ)) AS expires_at
    FROM upload_credentials
    WHERE regexp_full_match(expiration, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?'
        || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
    GROUP BY uuid
)
SELECT uuid, expires_at,
       coalesce(expires_at < TIMESTAMPTZ '2025-07-01 04:20:00+00', false) AS may_check
FROM file_catalog LEFT JOIN expiries USING (uuid)
WHERE upload_status = 'pending'
"""

ETAG_CONFLICTS_SQL = """
SELECT uuid, c.etag AS original_etag, last(e.etag ORDER BY edited_at, edit_id) AS current_etag,
       max(edited_at) AS last_edited_at, count(DISTINCT edit_id) AS edit_count
FROM file_catalog c JOIN catalog_edits e USING (uuid)
WHERE c.upload_status = 'pending'
GROUP BY uuid, c.etag
HAVING current_etag <> original_etag
"""

CATALOG_MERGE_EDITS_SQL = """
WITH history AS (
    SELECT *, 0 AS turn FROM file_catalog
    UNION ALL BY NAME
    SELECT *, row_number() OVER (ORDER BY edited_at, edit_id) AS turn FROM catalog_edits
)
SELECT uuid, max(accession) AS accession, arg_max(etag, turn) AS etag,
       arg_max(status, turn) AS status, arg_max(upload_status, turn) AS upload_status,
       arg_max(md5sum, turn) AS md5sum, max(edited_at) AS last_edited_at
FROM history GROUP BY uuid
"""

CRAM_REFERENCE_RESOLUTION_SQL = """
SELECT c.uuid,
       CASE WHEN coalesce(len(c.reference_files), 0) = 0 THEN 'no reference'
            WHEN r.uuid IS NULL THEN 'unknown entry'
            WHEN o.object_path IS NULL THEN 'not stored' ELSE 'ok' END AS outcome,
       r.uuid AS reference_uuid, replace(r.s3_uri, 's3://', '/') AS reference_path,
       starts_with(hex(o.object_bytes), '1F8B') AS reference_gzipped
FROM file_catalog c
LEFT JOIN file_catalog r ON c.reference_files[1] = '/reference-files/' || r.accession || '/'
LEFT JOIN stored_objects o ON o.object_path = replace(r.s3_uri, 's3://', '/')
WHERE c.file_format = 'cram'
"""

DUPLICATE_FILE_GROUPS_SQL = """
WITH RECURSIVE marks AS (
    SELECT uuid, accession, unnest([1, 2, 3]) AS kind,
           unnest([md5sum, content_md5sum, s3_uri]) AS mark
    FROM file_catalog WHERE status NOT IN ('replaced', 'deleted')
), reached(uuid, accession) AS (
    SELECT uuid, accession FROM marks
    UNION
    SELECT r.uuid, b.accession
    FROM reached r
    JOIN marks a ON a.accession = r.accession
    JOIN marks b ON b.kind = a.kind AND b.mark = a.mark AND a.mark <> ''
)
SELECT uuid, min(accession) AS group_accession, count(*) AS group_size
FROM reached GROUP BY uuid HAVING group_size > 1
"""

BROKEN_REFERENCE_IMPACT_SQL = """
WITH RECURSIVE entries AS (
    SELECT *, '/reference-files/' || accession || '/' AS link,
           status IN ('replaced', 'deleted')
               OR upload_status IN ('invalidated', 'file not found') AS is_broken
    FROM file_catalog
), needs AS (
    SELECT uuid, link, unnest(reference_files) AS needed FROM entries WHERE NOT is_broken
), routes(uuid, link, passed, origin) AS (
    SELECT uuid, link, []::VARCHAR[], accession FROM entries WHERE is_broken
    UNION
    SELECT n.uuid, n.link, list_append(r.passed, n.link), r.origin
    FROM routes r JOIN needs n ON n.needed = r.link
    WHERE NOT list_contains(r.passed, n.link)
)
SELECT uuid, min(len(passed))::INT AS distance,
       first(origin ORDER BY len(passed), origin) AS broken_accession
FROM routes WHERE len(passed) > 0 GROUP BY uuid
"""
