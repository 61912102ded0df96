WITH escaped AS (
    SELECT *, list_transform([reference_name, source, feature_type, name], lambda text, field: nullif(array_to_string(
        list_transform(regexp_extract_all(text, '(?s).'), lambda c:
            if(unicode(c) < 32 OR unicode(c) = 127 OR c = '%' OR (field = 4 AND c IN (';', '=', '&', ',')),
               printf('%%%02X', unicode(c)), c)), ''), '')) AS texts
    FROM stored_features
    WHERE reference_name IS NOT NULL AND 0 <= start_pos AND start_pos < end_pos
)
SELECT concat_ws(chr(9), coalesce(texts[1], '.'), coalesce(texts[2], '.'), coalesce(texts[3], '.'),
                 start_pos + 1, end_pos, '.',
                 CASE strand WHEN 'FORWARD' THEN '+' WHEN 'REVERSE' THEN '-' WHEN 'UNKNOWN' THEN '?' ELSE '.' END, '.',
                 concat('ID=', feature_id, ';Name=' || texts[4])) AS line
FROM escaped
