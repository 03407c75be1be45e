-- The last 100 login attempts of each service.
SELECT service, row_number() OVER (PARTITION BY service ORDER BY run_at DESC, run_id DESC)::INT AS recency,
    run_id, account_id, run_at, success, duration_seconds, error_message, cookie_age_days
FROM refresh_runs
QUALIFY recency <= 100
