SELECT make_timestamp(micros)::DATE AS write_date, count(*) AS files, sum(size_bytes)::BIGINT AS total_bytes,
    count(*) FILTER (size_bytes < 1048576) AS small_files, count(*) FILTER (size_bytes = 0) AS empty_files,
    max(wait) AS longest_wait_seconds
FROM (
    SELECT size_bytes, epoch_us(last_modified) AS micros,
        (micros - lag(micros) OVER (ORDER BY micros)) // 1000000 AS wait
    FROM bucket_objects
    WHERE object_key LIKE 'data/%.parquet' AND object_key NOT LIKE 'data/%/%'
)
GROUP BY write_date
