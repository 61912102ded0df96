SELECT read_id, concat_ws(' ', name, description) AS description, sequence, quality_scores AS quality
FROM stored_reads
WHERE coalesce(name, description) IS NOT NULL AND length(sequence) = length(quality_scores)
