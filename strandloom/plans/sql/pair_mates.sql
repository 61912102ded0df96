SELECT sample_id, left(name, length(name) - 2) AS template,
       count(*) FILTER (ends_with(name, '/1')) AS n_first, count(*) FILTER (ends_with(name, '/2')) AS n_second,
       min(read_id) FILTER (ends_with(name, '/1')) AS first_read_id,
       min(read_id) FILTER (ends_with(name, '/2')) AS second_read_id,
       CASE WHEN n_first = 0 OR n_second = 0 THEN 'orphan'
            WHEN n_first = 1 AND n_second = 1 THEN 'paired' ELSE 'ambiguous' END AS status
FROM stored_reads
WHERE right(name, 2) IN ('/1', '/2')
GROUP BY sample_id, template
