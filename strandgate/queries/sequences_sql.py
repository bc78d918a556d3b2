"""DuckDB reference SQL for FASTA, FASTQ and alignments, used for expected results in tests."""

WITH_LINES = r"""
WITH lines AS (
    SELECT *, regexp_replace(line_text, '\r$', '') AS text
    FROM staged_lines JOIN staged_files USING (file_id)
)"""

_WITH_FASTA = rf"""{WITH_LINES}, fasta AS (
    SELECT *, if(text LIKE '>%', regexp_extract(text, '>([^ \t]*)', 1), NULL) AS id
    FROM lines WHERE file_format = 'fasta'
)"""

FASTA_RECORDS_SQL = f"""{_WITH_FASTA}
SELECT file_id, record_no, min(line_no) AS header_line_no, max(id) AS sequence_id,
       count(*) - 1 AS line_count, sum(if(id IS NULL, length(text), 0))::BIGINT AS sequence_length
FROM (SELECT *, count(id) OVER (PARTITION BY file_id ORDER BY line_no) AS record_no FROM fasta)
WHERE record_no > 0 GROUP BY file_id, record_no
"""

FASTA_ERRORS_SQL = f"""{_WITH_FASTA}
SELECT file_id, line_no, 1 AS error_code, 'first_line' AS error_type FROM fasta
QUALIFY id IS NULL AND line_no = min(line_no) OVER (PARTITION BY file_id)
UNION ALL
SELECT file_id, line_no, 2, 'duplicate_id' FROM fasta WHERE id IS NOT NULL
QUALIFY line_no > min(line_no) OVER (PARTITION BY file_id, id)
UNION ALL
SELECT file_id, line_no, 4, 'alphabet' FROM fasta
WHERE id IS NULL AND regexp_matches(text, '[^A-Za-z]')
"""

FASTA_FILE_CHECK_SQL = f"""
SELECT file_id, line_no IS NULL AS valid, coalesce(e.error_code, 0) AS error_code,
       line_no AS error_line,
       CASE e.error_code
           WHEN 1 THEN 'the first line does not start with a > (rule 1 violated).'
           WHEN 2 THEN 'there are duplicate sequence identifiers in the file (rule 7 violated)'
           WHEN 4 THEN 'there are characters in a sequence line other than [A-Za-z]'
       END AS message
FROM staged_files LEFT JOIN ({FASTA_ERRORS_SQL}) e USING (file_id)
WHERE file_format = 'fasta'
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY line_no, e.error_code) = 1
"""

FASTQ_RECORDS_SQL = f"""{WITH_LINES}
SELECT file_id, (line_no + 3) // 4 AS record_no,
       max(text) FILTER (line_no % 4 = 1) AS header_text,
       max(text) FILTER (line_no % 4 = 2) AS bases,
       max(text) FILTER (line_no % 4 = 3) AS separator_text,
       max(text) FILTER (line_no % 4 = 0) AS quality
FROM lines WHERE file_format = 'fastq' GROUP BY file_id, record_no
"""

FASTQ_ERRORS_SQL = f"""
WITH records AS ({FASTQ_RECORDS_SQL})
SELECT file_id, 4 * record_no - 3 AS line_no, 'header' AS error_type FROM records
WHERE header_text NOT LIKE '@%'
UNION ALL
SELECT file_id, 4 * record_no - 2, 'alphabet' FROM records
WHERE NOT regexp_full_match(bases, '[ACGTNacgtn.]+')
UNION ALL
SELECT file_id, 4 * record_no - 1, 'separator' FROM records WHERE separator_text NOT LIKE '+%'
UNION ALL
SELECT file_id, 4 * record_no, 'quality_length' FROM records WHERE length(bases) <> length(quality)
UNION ALL
SELECT file_id, 4 * record_no - CASE WHEN header_text IS NULL THEN 3 WHEN bases IS NULL THEN 2
                                     WHEN separator_text IS NULL THEN 1 ELSE 0 END, 'incomplete'
FROM records WHERE (header_text || bases || separator_text || quality) IS NULL
"""

ALIGNMENT_ORDER_BREAKS_SQL = """
WITH records AS (
    SELECT *, if(ref_id < 0, [1], [0, ref_id, pos]) AS place
    FROM staged_alignments JOIN staged_files USING (file_id) WHERE file_format IN ('bam', 'cram')
)
SELECT file_id, record_no, ref_id, pos, lag(record_no) OVER file AS previous_record_no,
       lag(ref_id) OVER file AS previous_ref_id, lag(pos) OVER file AS previous_pos
FROM records
WINDOW file AS (PARTITION BY file_id ORDER BY record_no)
QUALIFY place < lag(place) OVER file
"""

ALIGNMENT_FILE_CHECK_SQL = f"""
WITH counted AS (
    SELECT file_id, file_format, count(record_no) AS records,
           file_id NOT IN (SELECT file_id FROM ({ALIGNMENT_ORDER_BREAKS_SQL})) AS valid
    FROM staged_files LEFT JOIN staged_alignments USING (file_id)
    WHERE file_format IN ('bam', 'cram') GROUP BY file_id, file_format
)
SELECT file_id, valid, if(valid, records, NULL) AS read_count,
       if(valid, NULL, 'the ' || file_format || ' file is not sorted') AS message
FROM counted
"""
