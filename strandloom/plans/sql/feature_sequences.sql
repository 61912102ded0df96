WITH parents AS (
    SELECT * FROM stored_sequences QUALIFY sequence_id = max(sequence_id) OVER (PARTITION BY name)
), spans AS (
    SELECT feature_id, sequence_id, alphabet, strand, sequence[start_pos + 1:end_pos] AS text,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS bases
    FROM stored_features JOIN parents ON reference_name = parents.name
    WHERE alphabet IN ('DNA', 'RNA', 'PROTEIN')
      AND 0 <= start_pos AND start_pos < end_pos AND end_pos <= length(sequence)
)
SELECT feature_id, sequence_id, alphabet,
       CASE WHEN alphabet = 'PROTEIN' THEN translate(text, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            WHEN strand IS DISTINCT FROM 'REVERSE' THEN bases
            ELSE array_to_string(list_reverse(regexp_extract_all(
                if(alphabet = 'DNA', translate(bases, 'atcgrykmbvdh', 'tagcyrmkvbhd'),
                                     translate(bases, 'aucgrykmbvdh', 'uagcyrmkvbhd')), '(?s).')), '') END AS sequence,
       length(text) AS length
FROM spans
