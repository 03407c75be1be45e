-- The newest data file of every account, service and zone.
WITH data_files AS (
    SELECT * EXCLUDE (content) FROM lake_files WHERE regexp_matches(file_name, '\.(json|csv|ndjson|parquet|tsv|html)$')
), grid AS (
    SELECT *, unnest(['landing', 'raw', 'staging', 'curated']) AS lake_zone
    FROM (
        SELECT account_id, unnest(['video', 'audience', 'distro_a', 'distro_b', 'links', 'ads']) AS service
        FROM (SELECT DISTINCT account_id FROM lake_files)
    )
)
SELECT account_id, service, lake_zone, count(file_id) AS file_count,
    last(file_name ORDER BY modified_at, file_id) AS latest_file, max(modified_at) AS latest_at,
    (epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(latest_at)) / 3600e6 AS hours_old,
    floor(hours_old / 24)::BIGINT AS days_old,
    CASE
        WHEN file_count = 0 THEN 'missing' WHEN hours_old > 48 THEN 'critical' WHEN hours_old > 24 THEN 'warning'
        ELSE 'healthy'
    END AS status
FROM grid LEFT JOIN data_files USING (account_id, service, lake_zone)
GROUP BY account_id, service, lake_zone
