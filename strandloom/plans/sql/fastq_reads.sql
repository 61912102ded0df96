WITH numbered AS (
    SELECT file_id, replace(line, chr(13), '') AS line,
           row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS n
    FROM fastq_lines
), records AS (
    SELECT file_id, n // 4 AS record_index, list(line ORDER BY n) AS lines FROM numbered GROUP BY ALL
), checked AS (
    SELECT *, lines[1][2:] AS header,
           len(lines) = 4 AND starts_with(lines[1], '@') AND lines[3] IN ('+', '+' || lines[1][2:])
               AND length(lines[2]) = length(lines[4]) AND regexp_full_match(lines[4], '[!-~]*') AS sound
    FROM records
)
SELECT file_id, record_index, split_part(header, ' ', 1) AS name, header AS description, 'DNA' AS alphabet,
       lines[2] AS sequence, length(lines[2]) AS length, lines[4] AS quality_scores
FROM checked
QUALIFY bool_and(sound) OVER (PARTITION BY file_id)
