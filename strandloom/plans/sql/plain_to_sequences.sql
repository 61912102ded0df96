SELECT record_id, name, annotations['description_line'] AS description,
       CASE WHEN alphabet_name IN ('DNA', 'RNA') THEN alphabet_name
            WHEN alphabet_name IN ('PROTEIN', 'PROTEIN-TERM') THEN 'PROTEIN' END AS alphabet,
       symbols AS sequence, length(symbols) AS length
FROM plain_records
WHERE coalesce(name, alphabet_name, symbols) IS NOT NULL OR annotations IS NOT NULL
