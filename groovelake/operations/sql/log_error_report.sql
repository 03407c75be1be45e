-- Errors and warnings in the logs of the last day.
WITH lines AS (
    SELECT DISTINCT *,
        CASE WHEN contains(message, 'ERROR') THEN 'error' WHEN contains(message, 'WARNING') THEN 'warning' END AS level
    FROM log_lines
)
SELECT account_id, log_file, count(*) FILTER (level = 'error') AS error_count,
    count(*) FILTER (level = 'warning') AS warning_count,
    coalesce(list(trim(message, ' ') ORDER BY line_no) FILTER (level = 'error'), [])[:3] AS sample_errors,
    coalesce(list(trim(message, ' ') ORDER BY line_no) FILTER (level = 'warning'), [])[:3] AS sample_warnings
FROM lines
GROUP BY account_id, log_file
HAVING max(logged_at) > TIMESTAMPTZ '2025-06-30 00:00:00+00' AND count(level) > 0
