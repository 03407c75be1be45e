-- Each advertised track's monthly spend and net earnings since its first ad day, with the running return.
WITH names AS (
    SELECT campaign_id, last(campaign_name ORDER BY extracted_at, record_id) FILTER (campaign_name IS NOT NULL) AS name,
        trim(split_part(name, ' - ', 1), ' ') AS artist, lower(trim(split_part(name, ' - ', 2), ' ')) AS title_key
    FROM ad_days GROUP BY campaign_id
), spent AS (
    SELECT lower(coalesce(artist_name, artist)) AS artist_key, title_key, stat_date AS day, spend_usd
    FROM ad_days JOIN names USING (campaign_id) LEFT JOIN artist_roster ON alias = lower(artist)
    WHERE stat_date IS NOT NULL AND artist <> '' AND artist NOT ILIKE 'the %'
        AND title_key NOT IN ('', 'streaming', 'broad', 'techno', 'hard trance', 'broad spotify')
    QUALIFY row_number() OVER (PARTITION BY campaign_id, adset_id, stat_date ORDER BY extracted_at DESC, record_id DESC) = 1
), sold AS (
    SELECT lower(coalesce(artist_name, trim(artist, ' '))) AS artist_key, lower(trim(title, ' ')) AS title_key,
        sale_date AS day, quantity, coalesce(earnings_usd, 0) - coalesce(fee_usd, 0) AS net
    FROM royalty_lines LEFT JOIN artist_roster ON alias = lower(trim(artist, ' '))
), months AS (
    SELECT artist_key, title_key, date_trunc('month', day)::DATE AS month_start,
        coalesce(sum(spend_usd), 0)::DECIMAL(22, 2) AS spend_usd, coalesce(sum(quantity), 0)::BIGINT AS streams,
        coalesce(sum(net), 0)::DECIMAL(30, 6) AS earned_usd
    FROM (
        SELECT * FROM spent
        UNION ALL BY NAME
        SELECT * FROM sold WHERE EXISTS (
            FROM spent WHERE spent.artist_key = sold.artist_key AND spent.title_key = sold.title_key AND spent.day <= sold.day
        )
    )
    GROUP BY ALL
)
SELECT *, (sum(earned_usd - spend_usd) OVER so_far)::DECIMAL(30, 6) AS balance_usd,
    balance_usd::DOUBLE / nullif(sum(spend_usd) OVER so_far, 0) AS roi
FROM months WINDOW so_far AS (PARTITION BY artist_key, title_key ORDER BY month_start)
