-- Login success per service and day, over the last 30 days.
SELECT service, make_timestamp(epoch_us(run_at))::DATE AS run_date, count(*) AS attempts,
    count(*) FILTER (success) AS successes, successes / attempts AS success_rate
FROM refresh_runs
WHERE run_at > TIMESTAMPTZ '2025-06-01 00:00:00+00'
GROUP BY service, run_date
