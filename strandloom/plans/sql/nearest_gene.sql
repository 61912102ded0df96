WITH located AS (
    SELECT * FROM stored_features WHERE reference_name IS NOT NULL AND 0 <= start_pos AND start_pos < end_pos
)
SELECT site.feature_id, gene.feature_id AS gene_id, gene.name AS gene_name,
       CASE WHEN gene.feature_id IS NOT NULL
            THEN greatest(0, gene.start_pos - site.end_pos + 1, site.start_pos - gene.end_pos + 1) END AS distance
FROM located AS site LEFT JOIN (SELECT * FROM located WHERE feature_type = 'gene') AS gene USING (reference_name)
WHERE site.feature_type IN ('variation', 'repeat_region')
QUALIFY row_number() OVER (PARTITION BY site.feature_id ORDER BY distance, gene_id) = 1
