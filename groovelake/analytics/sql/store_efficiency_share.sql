-- Each store's payout, reach and share within an account.
SELECT *, streams / nullif(sum(streams) OVER (PARTITION BY account_id), 0) AS market_share
FROM (
    SELECT account_id, store, coalesce(sum(quantity), 0)::BIGINT AS streams,
        coalesce(sum(earnings_usd), 0)::DECIMAL(28, 6) AS revenue_usd,
        revenue_usd / nullif(streams, 0) AS revenue_per_stream, count(DISTINCT country) AS countries
    FROM royalty_lines
    GROUP BY account_id, store
)
