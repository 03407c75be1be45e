-- Monthly growth, trend, store diversity and relative size per artist.
WITH named_lines AS (
    SELECT t.*, coalesce(r.artist_name, trim(t.artist, ' ')) AS artist_name
    FROM royalty_lines t LEFT JOIN artist_roster r ON r.alias = lower(trim(t.artist, ' '))
    WHERE trim(t.artist, ' ') <> ''
), stores AS (
    SELECT artist_name, date_trunc('month', sale_date)::DATE AS month_start, store,
        coalesce(sum(quantity), 0) AS played, coalesce(sum(earnings_usd), 0) AS earned
    FROM named_lines WHERE sale_date IS NOT NULL GROUP BY ALL
), months AS (
    SELECT artist_name, month_start, sum(played)::BIGINT AS streams, sum(earned)::DECIMAL(28, 6) AS revenue_usd,
        count(store) FILTER (played > 0) AS stores,
        1 - sum(played * played) FILTER (store IS NOT NULL AND played > 0)
            / pow(sum(played) FILTER (store IS NOT NULL AND played > 0), 2) AS store_diversity
    FROM stores GROUP BY artist_name, month_start
), slopes AS (
    SELECT m.artist_name, m.month_start,
        regr_slope(r.revenue_usd, datediff('month', m.month_start, r.month_start)) AS revenue_trend_usd
    FROM months m
    JOIN months r ON r.artist_name = m.artist_name AND datediff('month', r.month_start, m.month_start) BETWEEN 0 AND 5
    GROUP BY m.artist_name, m.month_start
    HAVING count(*) > 1
)
SELECT m.*, (m.streams - b.streams) / nullif(abs(b.streams), 0) AS stream_growth,
    (m.revenue_usd - b.revenue_usd)::DOUBLE / nullif(abs(b.revenue_usd), 0)::DOUBLE AS revenue_growth,
    s.revenue_trend_usd, m.streams / nullif(avg(m.streams) OVER (PARTITION BY m.month_start), 0) AS streams_vs_mean
FROM months m
LEFT JOIN months b ON b.artist_name = m.artist_name AND datediff('month', b.month_start, m.month_start) = 1
LEFT JOIN slopes s ON s.artist_name = m.artist_name AND s.month_start = m.month_start
