SELECT DISTINCT record_id, split_part(description, ' ', 1) AS name, description, 'DNA' AS alphabet, sequence,
       length(sequence) AS length, quality AS quality_scores
FROM fastq_records
WHERE description IS NOT NULL AND length(sequence) = length(quality) AND regexp_full_match(quality, '[!-~]*')
