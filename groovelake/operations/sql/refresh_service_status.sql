-- The state of each account's logins.
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY account_id, service ORDER BY run_at, run_id) AS place,
        run_at > TIMESTAMPTZ '2025-06-24 00:00:00+00' AS recent
    FROM refresh_runs
)
SELECT account_id, service, count(*) AS attempts, count(*) FILTER (success) AS successes,
    attempts - successes AS failures, max(run_at) AS last_run_at, max(run_at) FILTER (success) AS last_success_at,
    attempts - coalesce(max(place) FILTER (success), 0) AS consecutive_failures,
    (epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(last_success_at)) / 3600e6 AS hours_since_success,
    avg(duration_seconds) FILTER (success AND isfinite(duration_seconds)) AS avg_duration_seconds,
    arg_max(cookie_age_days, place) FILTER (isfinite(cookie_age_days)) AS cookie_age_days,
    avg(success::INT) FILTER (recent) AS recent_success_rate,
    avg(duration_seconds) FILTER (recent AND success AND isfinite(duration_seconds)) AS recent_duration_seconds
FROM runs
GROUP BY account_id, service
