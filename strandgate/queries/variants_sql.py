"""DuckDB SQL reference implementations of the genome and variant queries, used by the tests."""

from strandgate.queries.sequences_sql import WITH_LINES

NUMBER_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_TO_UPPER = "'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'"

_SEQUENCES = rf"""
WITH placed AS (
    SELECT *, line_text LIKE '>%' AS is_header, count_if(line_text LIKE '>%') OVER so_far AS number,
           sum(strlen(line_text) + 1) OVER so_far AS bytes
    FROM genome_lines WINDOW so_far AS (PARTITION BY assembly ORDER BY line_no)
), joined AS (
    SELECT assembly, number, min(bytes)::BIGINT AS byte_offset,
           regexp_extract(arg_min(line_text, line_no), '>([^ \t]*)', 1) AS chrom,
           coalesce(arg_min(length(line_text), line_no) FILTER (NOT is_header), 0) AS line_bases,
           translate(string_agg(if(is_header, '', line_text), '' ORDER BY line_no), {_TO_UPPER})
               AS bases
    FROM placed WHERE number > 0 GROUP BY assembly, number
)
SELECT * FROM joined QUALIFY number = min(number) OVER (PARTITION BY assembly, chrom)
"""

REFERENCE_GENOME_INDEX_SQL = f"""
SELECT assembly, chrom, length(bases) AS sequence_length, byte_offset, line_bases,
       md5(bases) AS sequence_md5, chrom_size IS NOT DISTINCT FROM length(bases) AS size_agrees
FROM ({_SEQUENCES}) LEFT JOIN chrom_sizes USING (assembly, chrom)
"""

VCF_RECORDS_SQL = f"""{WITH_LINES}, split AS (
    SELECT file_id, line_no, string_split(text, chr(9)) AS raw,
           if(len(raw) >= 8 AND raw[1] <> '' AND raw[4] <> '' AND ltrim(raw[2], '0') <> ''
               AND regexp_full_match(raw[2], '[0-9]{{1,18}}'), raw, NULL) AS c
    FROM lines WHERE file_format = 'vcf' AND text <> '' AND text NOT LIKE '#%'
)
SELECT file_id, line_no, c IS NOT NULL AS well_formed, c[1] AS chrom, c[2]::BIGINT AS pos,
       nullif(c[3], '.') AS variant_id, c[4] AS ref_allele,
       string_split(nullif(c[5], '.'), ',') AS alt_alleles,
       if(regexp_full_match(c[6], {NUMBER_PATTERN}), try_cast(c[6] AS DOUBLE), NULL) AS qual,
       nullif(c[7], '.') AS filter_text, nullif(c[8], '.') AS info
FROM split
"""

_WITH_JUDGED = f"""
WITH sequences AS ({_SEQUENCES}), aliases AS (
    SELECT assembly, ucsc_name AS chrom, unnest([sequence_name, genbank_accn, refseq_accn]) AS name
    FROM assembly_report
), names AS (
    SELECT assembly, name, first(chrom ORDER BY name <> chrom, chrom) AS resolved_chrom
    FROM (SELECT assembly, chrom, chrom AS name FROM sequences
          UNION ALL
          SELECT * FROM aliases SEMI JOIN sequences USING (assembly, chrom)
          WHERE 'na' NOT IN (chrom, name))
    GROUP BY assembly, name
), trials AS (
    SELECT file_id, assembly AS declared, unnest(['GRCh38', 'GRCm39']) AS candidate
    FROM staged_files WHERE file_format = 'vcf'
), judged AS (
    SELECT v.*, declared, candidate, resolved_chrom,
           bases[pos:pos + length(ref_allele) - 1] AS covered,
           CASE WHEN NOT well_formed THEN 'malformed'
                WHEN resolved_chrom IS NULL THEN 'unknown_contig'
                WHEN length(covered) < length(ref_allele) THEN 'beyond_end'
                WHEN covered <> translate(ref_allele, {_TO_UPPER}) THEN 'mismatch' END AS error_type
    FROM ({VCF_RECORDS_SQL}) v JOIN trials USING (file_id)
    LEFT JOIN names n ON n.assembly = candidate AND n.name = v.chrom
    LEFT JOIN sequences s ON s.assembly = candidate AND s.chrom = resolved_chrom
)"""

VCF_CONTIG_RESOLUTION_SQL = f"""{_WITH_JUDGED}
SELECT file_id, chrom, resolved_chrom, count(*) AS variant_count
FROM judged WHERE declared = candidate AND well_formed GROUP BY ALL
"""

VCF_REF_MISMATCHES_SQL = f"""{_WITH_JUDGED}
SELECT file_id, line_no, error_type, ref_allele,
       if(error_type = 'mismatch', covered, NULL) AS genome_bases
FROM judged WHERE declared = candidate AND error_type IS NOT NULL
"""

VCF_ASSEMBLY_FIT_SQL = f"""{_WITH_JUDGED}, counted AS (
    SELECT file_id, candidate, count(line_no) AS variant_count,
           count(line_no) - count(error_type) AS match_count,
           candidate IS NOT DISTINCT FROM t.declared AS is_declared
    FROM trials t LEFT JOIN judged USING (file_id, candidate) GROUP BY ALL
)
SELECT *, match_count > 0 AND match_count = max(match_count) OVER (PARTITION BY file_id) AS is_best
FROM counted
"""

VCF_FILE_CHECK_SQL = f"""
SELECT f.file_id, coalesce(match_count = variant_count, false) AS valid, variant_count, match_count,
       100 * match_count / nullif(variant_count, 0) AS match_percent,
       CASE WHEN candidate IS NULL
                THEN 'assembly ' || coalesce(assembly, 'None') || ' is not supported.'
            WHEN NOT valid THEN 'Number of matches: ' || match_count || '/' || variant_count
       END AS message
FROM staged_files f
LEFT JOIN ({VCF_ASSEMBLY_FIT_SQL}) fit ON fit.file_id = f.file_id AND is_declared
WHERE file_format = 'vcf'
"""
