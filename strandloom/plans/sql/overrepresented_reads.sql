SELECT translate(sequence, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS sequence,
       count(*) AS n_reads, (sum(count(*)) OVER ())::BIGINT AS total_reads
FROM stored_reads
WHERE sequence <> ''
GROUP BY 1
QUALIFY n_reads >= 2 AND 1000 * n_reads >= total_reads
