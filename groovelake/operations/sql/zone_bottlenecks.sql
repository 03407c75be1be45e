-- Empty and lagging zones, and misplaced raw files.
WITH data_files AS (
    SELECT * EXCLUDE (content) FROM lake_files WHERE regexp_matches(file_name, '\.(json|csv|ndjson|parquet|tsv|html)$')
), checks AS (
    SELECT DISTINCT account_id, TIMESTAMPTZ '2025-07-01 00:00:00+00' AS checked_at FROM lake_files
), seen AS (
    SELECT *, floor((epoch_us(checked_at) - epoch_us(modified_at)) / 86400e6)::BIGINT AS age
    FROM checks JOIN data_files USING (account_id)
), ages AS (
    SELECT account_id, checked_at, service, lake_zone, min(age) AS age FROM seen GROUP BY ALL
), landing AS (
    SELECT account_id, checked_at, service, age AS landing_days FROM ages WHERE lake_zone = 'landing'
), blocked AS (
    SELECT account_id, checked_at, service, lake_zone, if(age IS NULL, 'no_data', 'behind') AS kind,
        age - landing_days AS days_behind
    FROM (SELECT *, unnest(['raw', 'staging', 'curated']) AS lake_zone FROM landing)
    LEFT JOIN ages USING (account_id, checked_at, service, lake_zone)
    WHERE age IS NULL OR days_behind > 1
    UNION ALL
    SELECT account_id, checked_at, service, lake_zone,
        if(bool_or(folder = 'streams'), 'newer_unread', 'wrong_location'), NULL
    FROM seen
    WHERE service = 'distro_b' AND lake_zone = 'raw' AND ends_with(file_name, '.json')
    GROUP BY account_id, checked_at, service, lake_zone
    HAVING max(modified_at) FILTER (folder = '') > coalesce(max(modified_at) FILTER (folder = 'streams'), '-infinity')
)
SELECT * EXCLUDE (checked_at) FROM blocked
