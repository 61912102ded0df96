SELECT name, description,
       CASE WHEN alphabet_name IN ('DNA', 'RNA') THEN alphabet_name
            WHEN alphabet_name IN ('PROTEIN', 'PROTEIN-TERM') THEN 'PROTEIN' END AS alphabet,
       symbols AS sequence, length(symbols) AS length, record_id, make_timestamp(epoch_us(revised_at)) AS revised_at
FROM rich_records
WHERE name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name ORDER BY revised_at DESC NULLS LAST, record_id DESC) = 1
