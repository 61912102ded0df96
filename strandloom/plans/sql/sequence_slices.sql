SELECT sequence_id, name, start, least(start + 1000, length(sequence)) AS "end", length(sequence) AS total_length,
       substr(sequence, start + 1, 1000) AS sequence
FROM (SELECT *, unnest(range(0, length(sequence), 1000)) AS start FROM stored_sequences)
