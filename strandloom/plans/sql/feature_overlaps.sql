WITH located AS (
    SELECT * FROM stored_features WHERE reference_name IS NOT NULL AND 0 <= start_pos AND start_pos < end_pos
)
SELECT a.feature_id AS left_id, b.feature_id AS right_id, reference_name,
       least(a.end_pos, b.end_pos) - greatest(a.start_pos, b.start_pos) AS overlap_length,
       CASE WHEN a.strand IN ('FORWARD', 'REVERSE') AND b.strand IN ('FORWARD', 'REVERSE')
            THEN a.strand = b.strand END AS same_strand
FROM located AS a JOIN located AS b USING (reference_name)
WHERE a.feature_id < b.feature_id AND overlap_length > 0
