SELECT record_id, string_split(description, ' ')[1] AS name, description, 'DNA' AS alphabet, sequence,
       length(sequence) AS length, quality AS quality_scores
FROM fastq_records
WHERE coalesce(description, sequence, quality) IS NOT NULL
