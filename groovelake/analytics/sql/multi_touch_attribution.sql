-- Time-decay attribution, with every day's revenue set against every touch of the 28 days before.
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
), named_lines AS (
    SELECT t.*, coalesce(r.artist_name, trim(t.artist, ' ')) AS artist_name
    FROM royalty_lines t LEFT JOIN artist_roster r ON r.alias = lower(trim(t.artist, ' '))
    WHERE trim(t.artist, ' ') <> ''
), contacts AS (
    SELECT split_part(campaign_name, ' - ', 1) AS artist, 'ad_campaign' AS channel,
        campaign_id::VARCHAR AS touchpoint, stat_date, clicks AS touches
    FROM current_ads WHERE contains(campaign_name, ' - ') AND trim(artist, ' ') NOT ILIKE 'the %'
    UNION ALL SELECT artist, 'promo_link', link_id, stat_date, clicked FROM (SELECT DISTINCT * FROM promo_links)
    UNION ALL SELECT artist, 'short_video', artist, stat_date, profile_views FROM current_video
), named AS (
    SELECT t.*, coalesce(r.artist_name, trim(t.artist, ' ')) AS artist_name
    FROM contacts t LEFT JOIN artist_roster r ON r.alias = lower(trim(t.artist, ' '))
    WHERE trim(t.artist, ' ') <> '' AND touches > 0 AND stat_date IS NOT NULL
), weighed AS (
    SELECT s.*, channel, touchpoint, coalesce(touches * pow(0.5, (sale_date - stat_date) / 7), 1) AS weight
    FROM (SELECT artist_name, sale_date, sum(earnings_usd) AS revenue FROM named_lines GROUP BY ALL) s
    LEFT JOIN named t ON t.artist_name = s.artist_name AND sale_date - stat_date BETWEEN 0 AND 27
    WHERE revenue <> 0
), credits AS (
    SELECT artist_name, coalesce(channel, 'organic') AS channel, coalesce(touchpoint, 'organic') AS touchpoint,
        0 AS touches, revenue * weight / sum(weight) OVER (PARTITION BY artist_name, sale_date) AS credit
    FROM weighed
)
SELECT *, round(sum(attributed_usd) OVER (PARTITION BY artist_name), 6) AS artist_revenue_usd,
    attributed_usd / nullif(artist_revenue_usd, 0) AS revenue_share
FROM (
    SELECT artist_name, channel, touchpoint, sum(touches)::BIGINT AS touches, sum(credit) AS attributed_usd
    FROM (SELECT * FROM credits UNION ALL SELECT artist_name, channel, touchpoint, touches, 0 FROM named)
    GROUP BY ALL
)
