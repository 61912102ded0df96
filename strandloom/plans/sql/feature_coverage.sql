WITH located AS (
    SELECT * FROM stored_features WHERE reference_name IS NOT NULL AND 0 <= start_pos AND start_pos < end_pos
), steps AS (
    SELECT reference_name, position, sum(step) AS step
    FROM (SELECT reference_name, unnest([start_pos, end_pos]) AS position, unnest([1, -1]) AS step FROM located)
    GROUP BY reference_name, position
    HAVING sum(step) <> 0
)
SELECT reference_name, position AS start, lead(position) OVER along AS "end", (sum(step) OVER along)::BIGINT AS depth
FROM steps
WINDOW along AS (PARTITION BY reference_name ORDER BY position)
QUALIFY depth > 0
