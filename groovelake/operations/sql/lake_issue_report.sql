-- Stale zones, login problems, split folders and logged errors.
WITH zones AS (
    SELECT account_id, service, lake_zone,
        (epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(max(modified_at))) / 3600e6 AS hours_old
    FROM lake_files WHERE regexp_matches(file_name, '\.(json|csv|ndjson|parquet|tsv|html)$') GROUP BY ALL
), logins AS (
    SELECT account_id, service, max(run_at) FILTER (success) AS logged_in,
        floor((epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(logged_in)) / 86400e6) AS age
    FROM (SELECT DISTINCT account_id, unnest(['video', 'audience', 'distro_a', 'distro_b']) AS service FROM lake_files)
    LEFT JOIN refresh_runs USING (account_id, service)
    GROUP BY account_id, service
)
SELECT account_id, service, 'stale_data' AS issue_type, lake_zone AS subject,
    if(hours_old > 48, 'critical', 'warning') AS severity, hours_old AS figure
FROM zones WHERE hours_old > 24
UNION ALL
SELECT account_id, service, if(age IS NULL, 'missing_login', 'old_login'), NULL,
    if(age <= if(service = 'distro_b', 7, 30), 'warning', 'critical'), age
FROM logins WHERE age IS NULL OR age > 7
UNION ALL
SELECT account_id, service, 'split_location', lake_zone, 'warning', NULL
FROM lake_files
WHERE service = 'distro_b' AND lake_zone = 'raw' AND ends_with(file_name, '.json') AND folder IN ('', 'streams')
GROUP BY account_id, service, lake_zone
HAVING count(DISTINCT folder) = 2
UNION ALL
SELECT account_id, NULL, 'logged_errors', log_file, 'notice',
    count(DISTINCT line_no) FILTER (contains(message, 'ERROR')) AS errors
FROM log_lines
GROUP BY account_id, log_file
HAVING errors > 0 AND max(logged_at) > TIMESTAMPTZ '2025-06-30 00:00:00+00'
