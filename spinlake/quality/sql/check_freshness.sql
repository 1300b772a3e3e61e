SELECT checked_at, count(object_key) AS listed_objects, coalesce(sum(size_bytes), 0)::BIGINT AS listed_bytes,
    count(*) FILTER (ends_with(object_key, '.parquet') AND epoch(last_modified) >= epoch(checked_at) - 86400)
        AS fresh_files,
    fresh_files > 0 AS passed
FROM (VALUES (TIMESTAMP '2025-04-07'), (TIMESTAMP '2025-04-08')) AS clocks (checked_at)
LEFT JOIN bucket_objects ON starts_with(object_key, 'data')
GROUP BY checked_at
