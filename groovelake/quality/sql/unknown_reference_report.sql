-- Artists, stores and campaigns that no list knows.
WITH artists AS (
    SELECT 'royalty_lines' AS table_name, artist FROM royalty_lines
    UNION ALL SELECT 'video_days', artist FROM video_days
    UNION ALL SELECT 'audience_days', artist FROM audience_days
    UNION ALL SELECT 'promo_links', artist FROM promo_links
)
SELECT table_name, 'artist' AS column_name, artist AS unknown_value, count(*) AS row_count
FROM artists
WHERE artist IS NOT NULL AND lower(trim(artist, ' ')) NOT IN (SELECT alias FROM artist_roster)
GROUP BY ALL
UNION ALL
SELECT 'royalty_lines', 'store', store, count(*)
FROM royalty_lines
WHERE lower(store) NOT IN (
    'sonavia', 'pellotune', 'klipvo', 'vidorra', 'wavenook', 'brontal', 'dulzeo', 'maretide', 'frenbo', 'glimsta'
)
GROUP BY store
UNION ALL
SELECT 'promo_links', 'campaign_id', campaign_id::VARCHAR, count(*)
FROM promo_links
WHERE campaign_id IS NOT NULL AND campaign_id NOT IN (SELECT campaign_id FROM ad_days)
GROUP BY campaign_id
