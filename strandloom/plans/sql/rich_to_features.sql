SELECT record_id, n - 1 AS feature_index, reference_name,
       if(f.source_term <> 'ANY', f.source_term, f.source) AS source,
       if(f.type_term <> 'ANY', f.type_term, f.type) AS feature_type,
       f.location.min - 1 AS start, f.location.max AS "end",
       CASE f.strand_token WHEN '+' THEN 'FORWARD' WHEN '-' THEN 'REVERSE'
                           WHEN '.' THEN 'INDEPENDENT' WHEN '?' THEN 'UNKNOWN' END AS strand,
       f.name AS name
FROM (
    SELECT record_id, name AS reference_name, unnest(features) AS f, generate_subscripts(features, 1) AS n
    FROM rich_records
)
