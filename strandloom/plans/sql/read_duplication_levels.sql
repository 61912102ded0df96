SELECT sample_id, copies, count(*) AS n_sequences,
       sum(copies) / sum(sum(copies)) OVER (PARTITION BY sample_id) AS read_fraction
FROM (
    SELECT sample_id, count(*) AS copies
    FROM stored_reads
    WHERE sequence <> ''
    GROUP BY sample_id, translate(sequence, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
)
GROUP BY sample_id, copies
