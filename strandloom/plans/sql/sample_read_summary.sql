WITH usable AS (
    SELECT read_id, length(sequence) AS n, len(regexp_extract_all(sequence, '[GCgc]')) AS n_gc,
           list_transform(string_split(quality_scores, ''), lambda c: ascii(c) - 33) AS scores
    FROM stored_reads
    WHERE sequence <> '' AND length(sequence) = length(quality_scores) AND regexp_full_match(quality_scores, '[!-~]*')
)
SELECT sample_id, sample_name, count(*) AS n_reads, count(n) AS n_usable, coalesce(sum(n), 0)::BIGINT AS n_bases,
       min(n) AS min_length, max(n) AS max_length, sum(n_gc) / sum(n) AS gc_fraction,
       sum(list_sum(scores)) / sum(n) AS mean_quality,
       sum(len(list_filter(scores, lambda score: score >= 30))) / sum(n) AS q30_fraction
FROM stored_reads LEFT JOIN usable USING (read_id) LEFT JOIN sample_sheet USING (sample_id)
GROUP BY sample_id, sample_name
