WITH bases AS (
    SELECT sample_id, unnest(range(length(sequence))) AS position,
           unnest(regexp_extract_all(sequence, '(?s).')) AS base,
           ascii(unnest(string_split(quality_scores, ''))) - 33 AS quality
    FROM stored_reads
    WHERE sequence <> '' AND length(sequence) = length(quality_scores) AND regexp_full_match(quality_scores, '[!-~]*')
), positions AS (
    SELECT sample_id, position, count(*) AS n_bases, count(*) FILTER (base IN ('N', 'n')) AS n_uncalled,
           avg(quality) AS mean_quality, list(quality::BIGINT ORDER BY quality) AS ranked
    FROM bases
    GROUP BY sample_id, position
)
SELECT * EXCLUDE (ranked), ranked[ceil(0.25 * n_bases)::BIGINT] AS lower_quartile,
       ranked[ceil(0.5 * n_bases)::BIGINT] AS median, ranked[ceil(0.75 * n_bases)::BIGINT] AS upper_quartile
FROM positions
