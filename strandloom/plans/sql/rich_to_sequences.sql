SELECT record_id, name, description,
       CASE WHEN alphabet_name IN ('DNA', 'RNA') THEN alphabet_name
            WHEN alphabet_name IN ('PROTEIN', 'PROTEIN-TERM') THEN 'PROTEIN' END AS alphabet,
       symbols AS sequence, length(symbols) AS length
FROM rich_records
WHERE coalesce(name, description, alphabet_name, symbols) IS NOT NULL OR features IS NOT NULL
