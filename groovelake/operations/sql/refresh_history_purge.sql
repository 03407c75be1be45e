-- Login attempts on either side of the 90-day cutoff.
SELECT service, count(*) FILTER (expired) AS deleted_runs, count(*) FILTER (NOT expired) AS kept_runs,
    min(run_at) FILTER (NOT expired) AS oldest_kept_at
FROM (SELECT *, run_at < TIMESTAMPTZ '2025-04-02 00:00:00+00' AS expired FROM refresh_runs)
GROUP BY service
