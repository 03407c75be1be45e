-- The overall health of each account.
WITH data_files AS (
    SELECT * EXCLUDE (content) FROM lake_files WHERE regexp_matches(file_name, '\.(json|csv|ndjson|parquet|tsv|html)$')
), checks AS (
    SELECT DISTINCT account_id, TIMESTAMPTZ '2025-07-01 00:00:00+00' AS checked_at FROM lake_files
), policies AS (
    SELECT * FROM (VALUES
        ('distro_b', 1, 1.5, 7), ('audience', 2, 1.2, 30), ('video', 2, 1.2, 30),
        ('distro_a', 3, 1.0, 30), ('links', 3, 1.0, 30), ('ads', 4, 0.8, 90)
    ) p(service, priority, factor, login_days)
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
), services AS (
    SELECT account_id, checked_at, service, priority, factor, landing_days,
        login_days - (
            SELECT min(floor((epoch_us(checked_at) - epoch_us(run_at)) / 86400e6)::BIGINT) FROM refresh_runs r
            WHERE r.account_id = c.account_id AND r.service = p.service AND success
        ) AS days_left,
        (
            SELECT coalesce(list(kind), []) FROM blocked b
            WHERE b.account_id = c.account_id AND b.service = p.service AND b.checked_at = c.checked_at
        ) AS kinds
    FROM checks c JOIN policies p ON true LEFT JOIN landing USING (account_id, checked_at, service)
), scored AS (
    SELECT *,
        CASE
            WHEN days_left IS NULL THEN 'missing' WHEN days_left < 0 THEN 'expired' WHEN days_left <= 3 THEN 'expiring'
            ELSE 'valid'
        END AS login_status,
        greatest(0, 100
            - floor(factor * CASE
                WHEN landing_days > 14 THEN 40 WHEN landing_days > 7 THEN 30
                WHEN landing_days > 3 THEN 15 WHEN landing_days > 1 THEN 5 ELSE 0
            END)
            - floor(factor * CASE
                WHEN days_left IS NULL THEN 50 WHEN days_left < 0 THEN 30 WHEN days_left <= 3 THEN 10 ELSE 0
            END)
            - floor(factor * 10 * len(kinds))
            - if(service = 'distro_b' AND landing_days > 7, 20, 0)
        )::INT AS health_score
    FROM services
), actions AS (
    SELECT account_id, checked_at, service, 'cookie_refresh' AS action_type,
        CASE WHEN days_left < -7 THEN 'critical' WHEN days_left >= 0 THEN 'medium' ELSE 'high' END AS priority
    FROM services WHERE days_left IS NULL OR days_left <= 3
    UNION ALL
    SELECT account_id, checked_at, service, 'run_extractor', if(landing_days > 7, 'high', 'low')
    FROM services WHERE landing_days > 3
    UNION ALL
    SELECT account_id, checked_at, service, 'fix_directory_mismatch', 'critical'
    FROM services WHERE list_contains(kinds, 'wrong_location')
    UNION ALL
    SELECT account_id, checked_at, service, 'run_cleaners', 'medium' FROM services WHERE list_contains(kinds, 'no_data')
), overall AS (
    SELECT account_id, checked_at, avg(health_score) AS mean, count(*) FILTER (health_score < 60) AS critical,
        CASE
            WHEN mean >= 80 AND critical = 0 THEN 'HEALTHY' WHEN mean >= 60 OR critical <= 1 THEN 'WARNING'
            WHEN mean >= 30 OR critical <= 2 THEN 'CRITICAL' ELSE 'FAILED'
        END AS status
    FROM scored GROUP BY account_id, checked_at
)
SELECT account_id, checked_at, mean AS avg_health_score, critical AS critical_services,
    (SELECT count(*) FROM actions a WHERE a.account_id = o.account_id AND priority <> 'low') AS action_count, status
FROM overall o
