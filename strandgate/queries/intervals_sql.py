"""DuckDB reference SQL for the interval queries, used for expected results in tests."""

from strandgate.queries.sequences_sql import WITH_LINES
from strandgate.queries.variants_sql import NUMBER_PATTERN

WITH_FAULTS = rf"""{WITH_LINES}, any_assembly AS (
    SELECT *, coalesce(file_format_type, file_format) AS layout,
           try_cast(regexp_extract(layout, '\d+') AS INT) AS n,
           coalesce(n, MAP {{'mpra_starr': 6, 'bigInteract': 5}}[layout], 3) AS standard,
           coalesce(n, MAP {{'bedpe': 3, 'mpra_starr': 11, 'bigInteract': 18}}[layout], 4) AS width,
           if(layout LIKE '%+', string_split(text, chr(9)), regexp_extract_all(text, '[^ \t]+'))
               AS cells,
           if(layout LIKE '%+' OR layout = 'bedpe', len(cells) >= width, len(cells) = width)
               AS count_ok,
           [if(regexp_full_match(c, '[0-9]+'), try_cast(c AS UINTEGER), NULL) FOR c IN cells]
               AS uints
    FROM lines
    WHERE text NOT LIKE '#%' AND regexp_matches(text, '[^ \t]') AND CASE file_format
        WHEN 'bed' THEN file_format_type IN ('bed3', 'bed3+', 'bed5', 'bed6', 'bed6+', 'bed9',
            'bed9+', 'bed12', 'bedGraph', 'mpra_starr')
        WHEN 'bigBed' THEN file_format_type IN ('bed3', 'bed3+')
        ELSE file_format IN ('bedpe', 'bigWig', 'bigInteract') AND file_format_type IS NULL END
), intervals AS (
    SELECT *, cells[1] AS chrom FROM any_assembly WHERE assembly IN ('GRCh38', 'GRCm39')
), fields AS (
    SELECT *, unnest(cells) AS cell, generate_subscripts(cells, 1)::INT AS i
    FROM intervals WHERE count_ok
), field_faults AS (
    SELECT file_id, line_no, i AS field_number, CASE
        WHEN i > standard THEN CASE
            WHEN layout = 'bigInteract' AND i IN (10, 11, 15, 16) AND uints[i] IS NULL THEN 'uint'
            WHEN (layout IN ('bedGraph', 'bigWig', 'mpra_starr')
                    OR layout = 'bigInteract' AND i = 6)
                AND NOT regexp_full_match(cell, {NUMBER_PATTERN}) THEN 'number' END
        WHEN i IN (2, 3, 7, 8, 10) AND uints[i] IS NULL THEN 'uint'
        WHEN i = 3 AND uints[3] <= uints[2] THEN 'order'
        WHEN i = 5 AND coalesce(uints[5] > 1000, true) THEN 'score'
        WHEN i = 6 AND cell NOT IN ('+', '-', '.') THEN 'strand'
    END AS error_type, cell
    FROM fields WHERE error_type IS NOT NULL
), bounds_faults AS (
    SELECT file_id, line_no, if(chrom_size IS NULL, 1, 3) AS field_number,
           if(chrom_size IS NULL, 'unknown_chrom', 'beyond_end') AS error_type,
           if(chrom_size IS NULL, 'chrom ' || chrom || ' not found',
               'bed->chromEnd[' || uints[3] || '] > chromSize[' || chrom_size || ']') AS message
    FROM intervals LEFT JOIN chrom_sizes USING (assembly, chrom)
    WHERE count_ok AND (chrom_size IS NULL OR uints[3] > chrom_size)
), faults AS (
    SELECT file_id, line_no, 'field_count' AS error_type FROM intervals WHERE NOT count_ok
    UNION ALL BY NAME FROM field_faults
    UNION ALL BY NAME FROM bounds_faults
)"""

INTERVAL_ROWS_SQL = (
    f"{WITH_FAULTS} SELECT file_id, line_no, cells, count_ok FROM intervals"
)

INTERVAL_FIELD_ERRORS_SQL = f"{WITH_FAULTS} SELECT * FROM field_faults"

INTERVAL_BOUNDS_ERRORS_SQL = f"{WITH_FAULTS} SELECT * FROM bounds_faults"

INTERVAL_LOAD_SQL = f"""{WITH_FAULTS}
SELECT file_id, line_no, assembly, chrom, uints[2]::BIGINT AS chrom_start,
       uints[3]::BIGINT AS chrom_end, cells[:standard][4] AS interval_name,
       uints[:standard][5]::INT AS score, cells[:standard][6] AS strand,
       cells[MAP {{'bedGraph': 4, 'bigWig': 4, 'bigInteract': 6, 'mpra_starr': 7}}[layout]]::DOUBLE
           AS signal_value
FROM intervals ANTI JOIN faults USING (file_id, line_no)
"""
