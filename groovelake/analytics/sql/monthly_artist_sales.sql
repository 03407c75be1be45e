-- Monthly revenue and streams per artist, with the leading store and country.
WITH named_lines AS (
    SELECT t.*, coalesce(r.artist_name, trim(t.artist, ' ')) AS artist_name
    FROM royalty_lines t LEFT JOIN artist_roster r ON r.alias = lower(trim(t.artist, ' '))
    WHERE trim(t.artist, ' ') <> ''
), dated AS (
    SELECT *, date_trunc('month', sale_date)::DATE AS month_start FROM named_lines WHERE sale_date IS NOT NULL
), sums AS (
    SELECT artist_name, month_start, coalesce(sum(earnings_usd), 0)::DECIMAL(28, 6) AS total_revenue_usd,
        coalesce(sum(quantity), 0)::BIGINT AS total_streams,
        total_revenue_usd / nullif(total_streams, 0) AS revenue_per_stream
    FROM dated GROUP BY artist_name, month_start
), stores AS (
    SELECT artist_name, month_start, first(store ORDER BY streams DESC, store) AS top_store
    FROM (
        SELECT artist_name, month_start, store, coalesce(sum(quantity), 0)::BIGINT AS streams
        FROM dated WHERE store IS NOT NULL GROUP BY ALL
    )
    GROUP BY ALL
), countries AS (
    SELECT artist_name, month_start, first(country ORDER BY streams DESC, country) AS top_country
    FROM (
        SELECT artist_name, month_start, country, coalesce(sum(quantity), 0)::BIGINT AS streams
        FROM dated WHERE country IS NOT NULL GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT * FROM sums
LEFT JOIN stores USING (artist_name, month_start)
LEFT JOIN countries USING (artist_name, month_start)
