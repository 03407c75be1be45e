-- A year of each account's revenue as a random walk with drift.
WITH account_months AS (
    SELECT account_id, date_trunc('month', sale_date)::DATE AS month_start,
        coalesce(sum(earnings_usd), 0)::DECIMAL(28, 6) AS revenue_usd
    FROM royalty_lines WHERE sale_date IS NOT NULL GROUP BY ALL
), steps AS (
    SELECT account_id, month_start, ln(revenue_usd) AS y, y - lag(y) OVER in_order AS rise,
        date_diff('month', lag(month_start) OVER in_order, month_start) AS gap
    FROM account_months WHERE revenue_usd > 0 AND month_start < DATE '2025-07-01'
    WINDOW in_order AS (PARTITION BY account_id ORDER BY month_start)
), walks AS (
    SELECT account_id, max(month_start) AS last_month, arg_max(y, month_start) AS last_y,
        (last_y - arg_min(y, month_start)) / date_diff('month', min(month_start), last_month) AS drift
    FROM steps GROUP BY account_id HAVING count(*) >= 12
), spreads AS (
    SELECT account_id, sqrt(sum(pow((rise - gap * drift) / sqrt(gap), 2)) / (count(gap) - 1)) AS volatility
    FROM steps JOIN walks USING (account_id) GROUP BY account_id
), future AS (
    SELECT *, (DATE '2025-07-01' + to_months(unnest(range(12))::INT))::DATE AS month_start
    FROM walks JOIN spreads USING (account_id)
)
SELECT account_id, month_start, drift, volatility, exp(last_y + ahead * drift) AS base_usd,
    base_usd * exp(volatility * sqrt(ahead)) AS best_usd, base_usd / exp(volatility * sqrt(ahead)) AS worst_usd
FROM (SELECT *, date_diff('month', last_month, month_start) AS ahead FROM future)
