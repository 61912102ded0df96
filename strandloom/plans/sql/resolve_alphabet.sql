SELECT sequence_id, alphabet, CASE WHEN alphabet IN ('DNA', 'RNA', 'PROTEIN') THEN alphabet END AS alphabet_name
FROM stored_sequences
