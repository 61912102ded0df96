WITH ranked AS (
    SELECT taxon, sequence, length(sequence) AS n, row_number() OVER longest_first AS n_taken,
           2 * sum(length(sequence)) OVER longest_first >= sum(length(sequence)) OVER (PARTITION BY taxon) AS has_half
    FROM stored_sequences
    WHERE alphabet = 'DNA' AND sequence <> ''
    WINDOW longest_first AS (PARTITION BY taxon ORDER BY length(sequence) DESC, sequence_id)
)
SELECT taxon, count(*) AS n_sequences, sum(n)::BIGINT AS total_length, max(n) AS max_length,
       max(n) FILTER (has_half) AS n50, min(n_taken) FILTER (has_half) AS l50,
       sum(len(regexp_extract_all(sequence, '[GCgc]')))
           / nullif(sum(len(regexp_extract_all(sequence, '[ACGTacgt]'))), 0) AS gc_fraction,
       sum(len(regexp_extract_all(sequence, '[Nn]{10,}')))::BIGINT AS n_gaps
FROM ranked
GROUP BY taxon
