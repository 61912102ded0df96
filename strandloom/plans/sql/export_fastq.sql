SELECT concat_ws(chr(10), '@' || concat_ws(' ', name, description), sequence, '+', quality_scores) AS record_text
FROM stored_reads
WHERE coalesce(name, description) IS NOT NULL
  AND length(sequence) = length(quality_scores)
  AND regexp_full_match(quality_scores, '[!-~]*')
  AND NOT regexp_matches(concat(name, description, sequence), '[\r\n]')
