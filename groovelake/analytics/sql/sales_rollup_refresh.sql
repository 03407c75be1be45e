-- Sales per period and member of each grain and dimension, with the last of three runs that added to them.
WITH lines AS (
    SELECT sale_date, store, country, quantity, earnings_usd,
        if(trim(artist, ' ') <> '', coalesce(artist_name, trim(artist, ' ')), NULL) AS name,
        CASE WHEN reporting_date < DATE '2025-05-01' THEN 1 WHEN reporting_date < DATE '2025-06-01' THEN 2 ELSE 3 END AS run
    FROM royalty_lines LEFT JOIN artist_roster ON alias = lower(trim(artist, ' '))
    WHERE sale_date IS NOT NULL
)
SELECT grain, date_trunc(grain, sale_date)::DATE AS period_start, dimension,
    CASE dimension WHEN 'store' THEN store WHEN 'country' THEN country WHEN 'artist' THEN name END AS member,
    count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS streams,
    coalesce(sum(earnings_usd), 0)::DECIMAL(28, 6) AS revenue_usd, max(run) AS last_run
FROM lines,
    unnest(['day', 'week', 'month', 'quarter']) AS grains(grain),
    unnest(['total', 'store', 'country', 'artist']) AS dimensions(dimension)
GROUP BY ALL
