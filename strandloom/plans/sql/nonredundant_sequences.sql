SELECT sequence_id, name, alphabet, length(sequence) AS length, count(*) OVER copies AS n_members
FROM stored_sequences
WHERE sequence <> ''
  AND CASE alphabet
      WHEN 'DNA' THEN regexp_full_match(sequence, '[acgtryswkmbdhvnACGTRYSWKMBDHVN-]*')
      WHEN 'RNA' THEN regexp_full_match(sequence, '[acguryswkmbdhvnACGURYSWKMBDHVN-]*')
      WHEN 'PROTEIN' THEN regexp_full_match(sequence, '[a-zA-Z*-]*') END
WINDOW copies AS (
    PARTITION BY alphabet, least(
        lower(sequence),
        CASE WHEN alphabet = 'DNA' THEN reverse(translate(lower(sequence), 'atcgrykmbvdh', 'tagcyrmkvbhd')) END)
)
QUALIFY sequence_id = min(sequence_id) OVER copies
