SELECT sequence_id, name, replace(alphabet, 'PROTEIN', 'PROTEIN-TERM') AS alphabet_name,
       if(alphabet = 'PROTEIN', upper(sequence), lower(sequence)) AS symbols, description AS description_line
FROM stored_sequences
WHERE CASE alphabet
      WHEN 'DNA' THEN regexp_full_match(sequence, '[acgtryswkmbdhvnACGTRYSWKMBDHVN-]*')
      WHEN 'RNA' THEN regexp_full_match(sequence, '[acguryswkmbdhvnACGURYSWKMBDHVN-]*')
      WHEN 'PROTEIN' THEN regexp_full_match(sequence, '[a-zA-Z*-]*') END
