WITH accepted AS (
    SELECT if(regexp_extract(description, '^[^ \t]*') = name, description, concat_ws(' ', name, description)) AS header,
           if(alphabet = 'PROTEIN', upper(sequence), lower(sequence)) AS residues
    FROM stored_sequences
    WHERE coalesce(name, description) IS NOT NULL
      AND CASE alphabet
          WHEN 'DNA' THEN regexp_full_match(sequence, '[acgtryswkmbdhvnACGTRYSWKMBDHVN-]*')
          WHEN 'RNA' THEN regexp_full_match(sequence, '[acguryswkmbdhvnACGURYSWKMBDHVN-]*')
          WHEN 'PROTEIN' THEN regexp_full_match(sequence, '[a-zA-Z*-]*') END
)
SELECT '>' || header || regexp_replace(residues, '(.{1,60})', chr(10) || '\1', 'g') AS record_text
FROM accepted
WHERE NOT regexp_matches(header, '[\r\n]')
