-- Monthly revenue per account against the month and the year before.
WITH account_months AS (
    SELECT account_id, date_trunc('month', sale_date)::DATE AS month_start,
        coalesce(sum(earnings_usd), 0)::DECIMAL(28, 6) AS revenue_usd
    FROM royalty_lines WHERE sale_date IS NOT NULL GROUP BY ALL
)
SELECT m.account_id, m.month_start, m.revenue_usd,
    CASE WHEN m.month_start - INTERVAL 1 MONTH >= first_month THEN coalesce(p.revenue_usd, 0) END AS previous_month_usd,
    CASE WHEN m.month_start - INTERVAL 1 YEAR >= first_month THEN coalesce(y.revenue_usd, 0) END AS previous_year_usd,
    (m.revenue_usd - previous_month_usd) / nullif(abs(previous_month_usd), 0) AS mom_growth,
    (m.revenue_usd - previous_year_usd) / nullif(abs(previous_year_usd), 0) AS yoy_growth
FROM (SELECT *, min(month_start) OVER (PARTITION BY account_id) AS first_month FROM account_months) m
LEFT JOIN account_months p ON p.account_id = m.account_id AND p.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN account_months y ON y.account_id = m.account_id AND y.month_start = m.month_start - INTERVAL 1 YEAR
