-- The login figures of each service, one row per metric.
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY service ORDER BY run_at, run_id) AS place,
        run_at > TIMESTAMPTZ '2025-06-24 00:00:00+00' AS recent
    FROM refresh_runs
), figures AS (
    SELECT service, MAP {
        'login_attempts_total': count(*)::DOUBLE,
        'login_successes_total': count(*) FILTER (success),
        'login_failures_total': count(*) FILTER (NOT success),
        'login_success_rate': avg(success::INT) FILTER (recent),
        'login_duration_seconds': avg(duration_seconds) FILTER (recent AND success AND isfinite(duration_seconds)),
        'login_cookie_age_days': arg_max(cookie_age_days, place) FILTER (isfinite(cookie_age_days)),
        'login_consecutive_failures': count(*) - coalesce(max(place) FILTER (success), 0),
        'login_hours_since_success':
            (epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(max(run_at) FILTER (success))) / 3600e6
    } AS metrics
    FROM runs GROUP BY service
)
SELECT * FROM (SELECT service, unnest(map_keys(metrics)) AS metric, unnest(map_values(metrics)) AS value FROM figures)
WHERE value IS NOT NULL
