"""DuckDB reference SQL for the table structure queries, used for expected results in tests."""

from strandgate.queries.sequences_sql import WITH_LINES

_WITH_TABLES = rf"""{WITH_LINES}, split AS (
    SELECT *, if(file_format = 'csv', ',', chr(9)) AS d,
           d || '(?:"((?:[^"]|"")*)"?)?([^' || d || ']*)' AS pattern,
           [replace(coalesce(parts[1], ''), '""', '"') || parts[2] FOR parts IN list_zip(
               regexp_extract_all(d || text, pattern, 1), regexp_extract_all(d || text, pattern, 2)
           )] AS cells,
           content_type IS NOT DISTINCT FROM 'fragments' AS is_headerless,
           line_no = min(line_no) OVER (PARTITION BY file_id) AS is_first
    FROM lines WHERE file_format IN ('csv', 'tsv') AND text NOT LIKE '#%'
), headers AS (
    SELECT file_id, line_no AS first_line, if(is_headerless, NULL, line_no) AS header_row,
           if(is_headerless, ['field' || i FOR i IN generate_series(1, len(cells))], cells)
               AS labels,
           json_extract_string(descriptor_json, '$.fields[*].name') AS names
    FROM split
    LEFT JOIN table_schemas s ON s.schema_name = coalesce(split.schema_name, content_type)
    WHERE is_first
), data AS (
    SELECT file_id, line_no AS row_number, cells, list_max(cells) = '' AS is_blank
    FROM split WHERE is_headerless OR NOT is_first
)"""

TABULAR_HEADERS_SQL = f"""{_WITH_TABLES}
SELECT file_id, header_row, count(*) FILTER (line_no < first_line) AS comment_lines, labels
FROM headers JOIN staged_lines USING (file_id) GROUP BY ALL
"""

TABULAR_ROWS_SQL = f"{_WITH_TABLES} SELECT * FROM data"

TABULAR_LABEL_ERRORS_SQL = f"""{_WITH_TABLES}, positions AS (
    SELECT *, unnest(generate_series(1, greatest(len(labels), len(names))))::INT AS i
    FROM headers WHERE header_row IS NOT NULL
)
SELECT file_id, i AS field_number,
       CASE WHEN labels[i] IS NULL THEN 'missing-label' WHEN labels[i] = '' THEN 'blank-label'
            WHEN list_position(labels, labels[i]) < i THEN 'duplicate-label'
            WHEN labels[i] <> names[i] THEN 'incorrect-label' END AS error_type,
       labels[i] AS label, names[i] AS field_name
FROM positions WHERE error_type IS NOT NULL
"""

TABULAR_SHAPE_ERRORS_SQL = f"""{_WITH_TABLES}
SELECT file_id, row_number, NULL::INT AS field_number, 'blank-row' AS error_type
FROM data WHERE is_blank
UNION ALL
SELECT file_id, row_number,
       unnest(generate_series(least(len(cells), len(labels)) + 1,
                              greatest(len(cells), len(labels))))::INT,
       if(len(cells) < len(labels), 'missing-cell', 'extra-cell')
FROM data JOIN headers USING (file_id) WHERE NOT is_blank
"""

TABULAR_STRICT_COLUMNS_SQL = f"""{_WITH_TABLES}, texts AS (
    SELECT file_id, row_number, 'extra-cell' AS error_type, cells FROM data WHERE NOT is_blank
    UNION ALL
    SELECT file_id, NULL, 'extra-label', labels FROM headers WHERE header_row IS NOT NULL
)
SELECT file_id, row_number,
       unnest(generate_series(len(names) + 1, len(cells)))::INT AS field_number,
       error_type, unnest(cells[len(names) + 1:]) AS extra_text
FROM texts JOIN headers USING (file_id)
"""
