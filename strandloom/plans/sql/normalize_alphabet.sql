SELECT record_id, alphabet_name,
       CASE WHEN alphabet_name IN ('DNA', 'RNA') THEN alphabet_name
            WHEN alphabet_name IN ('PROTEIN', 'PROTEIN-TERM') THEN 'PROTEIN' END AS alphabet
FROM plain_records
