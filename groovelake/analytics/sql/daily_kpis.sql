-- Streams, revenue, ad spend and engagement per day.
WITH video AS (
    SELECT * REPLACE (
        nullif(trim(artist, ' '), '') AS artist,
        TRY_CAST(regexp_extract(stat_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS stat_date
    )
    FROM video_days
), current_video AS (
    SELECT * FROM video WHERE artist IS NOT NULL AND stat_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY artist, stat_date ORDER BY processed_at DESC, record_id DESC) = 1
), current_ads AS (
    SELECT * FROM ad_days WHERE stat_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY campaign_id, adset_id, stat_date ORDER BY extracted_at DESC, record_id DESC
    ) = 1
), figures AS (
    SELECT sale_date AS kpi_date, quantity, earnings_usd FROM royalty_lines WHERE sale_date IS NOT NULL
    UNION ALL BY NAME SELECT stat_date AS kpi_date, spend_usd FROM current_ads
    UNION ALL BY NAME
    SELECT stat_date AS kpi_date,
        (coalesce(likes, 0) + coalesce(comments, 0) + coalesce(shares, 0)) / coalesce(nullif(video_views, 0), 1)
            AS engagement
    FROM current_video
)
SELECT kpi_date, coalesce(sum(quantity), 0)::BIGINT AS total_streams,
    coalesce(sum(earnings_usd), 0)::DECIMAL(28, 6) AS revenue_usd,
    coalesce(sum(spend_usd), 0)::DECIMAL(22, 2) AS ad_spend_usd, avg(engagement) AS engagement_rate
FROM figures
GROUP BY kpi_date
