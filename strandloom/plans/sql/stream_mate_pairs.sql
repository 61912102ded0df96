WITH mates AS (
    SELECT DISTINCT record_id, split_part(description, ' ', 1) AS name, left(name, length(name) - 2) AS template,
           epoch_us(called_at) AS micros
    FROM fastq_records
)
SELECT one.record_id AS first_id, two.record_id AS second_id, template, two.micros - one.micros AS lag_micros
FROM mates AS one JOIN mates AS two USING (template)
WHERE ends_with(one.name, '/1') AND ends_with(two.name, '/2') AND abs(lag_micros) <= 600000000
