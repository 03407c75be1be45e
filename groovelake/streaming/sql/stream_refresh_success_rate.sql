-- Login success per service in sliding seven-day windows.
SELECT service, to_timestamp(86400 * first_day) AS window_start, to_timestamp(86400 * (first_day + 7)) AS window_end,
    count(*) AS attempts, count(*) FILTER (success) AS successes, successes / attempts AS success_rate,
    avg(duration_seconds) FILTER (success AND isfinite(duration_seconds)) AS avg_duration_seconds
FROM (SELECT *, floor(epoch_us(run_at) / 86400e6) - unnest(range(7)) AS first_day FROM refresh_runs)
GROUP BY service, first_day
