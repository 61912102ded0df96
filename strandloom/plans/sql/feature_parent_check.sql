WITH parents AS (
    SELECT * FROM stored_sequences QUALIFY sequence_id = max(sequence_id) OVER (PARTITION BY name)
)
SELECT feature_id, reference_name,
       CASE WHEN reference_name IS NULL THEN 'no_reference'
            WHEN sequence_id IS NULL THEN 'unknown_reference'
            WHEN start_pos IS NULL OR end_pos IS NULL THEN 'no_span'
            WHEN start_pos < 0 OR start_pos >= end_pos THEN 'bad_span'
            WHEN end_pos > coalesce(length(sequence), length) THEN 'past_end' END AS problem,
       coalesce(length(sequence), length) AS parent_length
FROM stored_features LEFT JOIN parents ON reference_name = parents.name
WHERE problem IS NOT NULL
