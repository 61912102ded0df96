WITH totals AS (
    SELECT 'reads_to_fastq' AS conversion, count(*) FILTER (sound) AS n_kept,
           count(*) FILTER (sound IS NOT TRUE) AS n_bad
    FROM (
        SELECT coalesce(name, description) IS NOT NULL AND length(sequence) = length(quality_scores) AS sound
        FROM stored_reads
    )
    UNION ALL
    SELECT 'plain_to_sequences',
           count(*) FILTER (coalesce(name, alphabet_name, symbols) IS NOT NULL OR annotations IS NOT NULL),
           count(*) FILTER ((alphabet_name IN ('DNA', 'RNA', 'PROTEIN', 'PROTEIN-TERM')) IS NOT TRUE)
    FROM plain_records
    UNION ALL
    SELECT 'sequences_to_plain', count(*) FILTER (sound),
           count(*) FILTER (alphabet IS NULL OR (alphabet IN ('DNA', 'RNA', 'PROTEIN') AND sound IS NOT TRUE))
    FROM (
        SELECT alphabet,
               CASE alphabet
               WHEN 'DNA' THEN regexp_full_match(sequence, '[acgtryswkmbdhvnACGTRYSWKMBDHVN-]*')
               WHEN 'RNA' THEN regexp_full_match(sequence, '[acguryswkmbdhvnACGURYSWKMBDHVN-]*')
               WHEN 'PROTEIN' THEN regexp_full_match(sequence, '[a-zA-Z*-]*') END AS sound
        FROM stored_sequences
    )
)
SELECT conversion, stringency, stringency = 'STRICT' AND n_bad > 0 AS failed,
       CASE WHEN NOT failed THEN n_kept END AS n_rows,
       CASE WHEN NOT failed THEN if(stringency = 'LENIENT', n_bad, 0) END AS n_warnings
FROM (SELECT *, unnest(['STRICT', 'LENIENT', 'SILENT']) AS stringency FROM totals)
