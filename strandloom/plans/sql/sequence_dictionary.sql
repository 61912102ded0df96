SELECT name, sequence_id, alphabet, coalesce(length(sequence), length) AS length, md5(residues) AS md5,
       count(*) OVER versions AS n_rows, count(DISTINCT residues) OVER versions > 1 AS conflict
FROM (
    SELECT *, translate(sequence, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS residues
    FROM stored_sequences
    WHERE name IS NOT NULL
)
WINDOW versions AS (PARTITION BY name)
QUALIFY sequence_id = max(sequence_id) OVER versions
