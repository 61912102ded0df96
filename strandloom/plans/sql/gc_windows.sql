SELECT sequence_id, start, length(so_far) AS "end", length(regexp_replace(text, '[^ACGTacgt]', '', 'g')) AS n_called,
       length(regexp_replace(text, '[^GCgc]', '', 'g')) / nullif(n_called, 0) AS gc_fraction,
       length(replace(replace(so_far, 'C', ''), 'c', '')) - length(replace(replace(so_far, 'G', ''), 'g', ''))
           AS cumulative_skew
FROM (
    SELECT sequence_id, start, substr(sequence, start + 1, 200) AS text, left(sequence, start + 200) AS so_far
    FROM (SELECT *, unnest(range(0, length(sequence), 100)) AS start FROM stored_sequences WHERE alphabet = 'DNA')
)
