WITH tagged AS (
    SELECT DISTINCT record_id, upper(nullif(regexp_extract(description, 'BC:Z:([A-Za-z]*)', 1), '')) AS barcode
    FROM fastq_records
    WHERE coalesce(description, sequence, quality) IS NOT NULL
), samples AS (
    SELECT sample_id, translate(barcode, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS own
    FROM sample_sheet
), nearest AS (
    SELECT record_id, sample_id,
           len(list_filter(range(1, length(own) + 1), lambda i: own[i] <> barcode[i])) AS distance
    FROM tagged JOIN samples ON length(own) = length(barcode)
    WHERE distance <= 1
    QUALIFY rank() OVER (PARTITION BY record_id ORDER BY distance) = 1
)
SELECT record_id, barcode, CASE WHEN count(distance) = 1 THEN min(sample_id) END AS sample_id,
       min(distance) AS mismatches,
       CASE WHEN barcode IS NULL THEN 'no_barcode' WHEN count(distance) = 0 THEN 'unmatched'
            WHEN count(distance) = 1 THEN 'assigned' ELSE 'ambiguous' END AS status
FROM tagged LEFT JOIN nearest USING (record_id)
GROUP BY record_id, barcode
