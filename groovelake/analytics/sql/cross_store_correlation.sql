-- Correlation of daily track sales between every two stores.
WITH named_lines AS (
    SELECT t.*, coalesce(r.artist_name, trim(t.artist, ' ')) AS artist_name
    FROM royalty_lines t LEFT JOIN artist_roster r ON r.alias = lower(trim(t.artist, ' '))
    WHERE trim(t.artist, ' ') <> ''
), sums AS (
    SELECT store, sale_date, artist_name, lower(trim(title, ' ')) AS track,
        coalesce(sum(quantity), 0)::BIGINT AS streams, coalesce(sum(earnings_usd), 0)::DECIMAL(28, 6) AS revenue_usd
    FROM named_lines WHERE track <> '' GROUP BY ALL
)
SELECT a.store AS store_a, b.store AS store_b, count(*) AS shared_days,
    CASE WHEN count(DISTINCT a.streams) > 1 AND count(DISTINCT b.streams) > 1 THEN
        corr(a.streams, b.streams)
    END AS stream_correlation,
    CASE WHEN count(DISTINCT a.revenue_usd) > 1 AND count(DISTINCT b.revenue_usd) > 1 THEN
        corr(a.revenue_usd, b.revenue_usd)
    END AS revenue_correlation
FROM sums a JOIN sums b USING (artist_name, track, sale_date)
WHERE a.store < b.store
GROUP BY a.store, b.store
