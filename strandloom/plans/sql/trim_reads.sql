WITH usable AS (
    SELECT read_id, name, sequence, quality_scores,
           translate(sequence, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS bases,
           translate(nullif(adapter, ''), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS adapter
    FROM stored_reads LEFT JOIN sample_sheet USING (sample_id)
    WHERE sequence <> '' AND length(sequence) = length(quality_scores) AND regexp_full_match(quality_scores, '[!-~]*')
), searched AS (
    SELECT *, list_min(list_filter(range(length(bases)), lambda i:
        starts_with(bases[i + 1:], adapter) OR (length(bases) - i >= 8 AND starts_with(adapter, bases[i + 1:])))) AS cut
    FROM usable
), trimmed AS (
    SELECT *, regexp_replace(left(quality_scores, coalesce(cut, length(bases))), '[!-4]+$', '') AS kept FROM searched
)
SELECT read_id, name, left(sequence, length(kept)) AS sequence, length(kept) AS length, kept AS quality_scores,
       cut IS NOT NULL AS adapter_found
FROM trimmed
WHERE length(kept) >= 30
