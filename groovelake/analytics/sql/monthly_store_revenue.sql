-- Monthly gross and net revenue per distributor and store.
WITH dated AS (
    SELECT *, date_trunc('month', sale_date)::DATE AS month_start FROM royalty_lines WHERE sale_date IS NOT NULL
), sums AS (
    SELECT distributor, store, month_start, coalesce(sum(quantity), 0)::BIGINT AS total_streams,
        coalesce(sum(earnings_usd), 0)::DECIMAL(29, 6) AS gross_revenue_usd,
        (gross_revenue_usd - coalesce(sum(fee_usd), 0))::DECIMAL(29, 6) AS net_revenue_usd,
        net_revenue_usd / nullif(total_streams, 0) AS payout_per_stream
    FROM dated GROUP BY distributor, store, month_start
), countries AS (
    SELECT distributor, store, month_start, first(country ORDER BY streams DESC, country) AS top_country
    FROM (
        SELECT distributor, store, month_start, country, coalesce(sum(quantity), 0)::BIGINT AS streams
        FROM dated WHERE country IS NOT NULL GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT s.*, top_country
FROM sums s
LEFT JOIN countries c
    ON c.distributor = s.distributor AND c.store IS NOT DISTINCT FROM s.store AND c.month_start = s.month_start
