SELECT instrument, date_trunc('hour', make_timestamp(epoch_us(called_at))) AS hour_start, count(*) AS n_reads,
       sum(length(sequence))::BIGINT AS n_bases,
       coalesce(sum(len(regexp_extract_all(quality, '[?-~]'))), 0)::BIGINT AS n_q30
FROM (SELECT DISTINCT * FROM fastq_records)
WHERE called_at IS NOT NULL AND sequence IS NOT NULL
GROUP BY instrument, hour_start
