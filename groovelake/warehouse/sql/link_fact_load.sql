-- Promotion-link facts of roster artists.
WITH keyed_roster AS (
    SELECT alias, artist_name, dense_rank() OVER (ORDER BY artist_name) AS artist_id FROM artist_roster
), sums AS (
    SELECT link_id, stat_date, artist_id, artist_name, nullif(trim(track, ' '), '') AS track_title,
        nullif(lower(trim(traffic_source, ' ')), '') AS traffic_source, country, campaign_id,
        coalesce(sum(opened), 0)::BIGINT AS opened, coalesce(sum(clicked), 0)::BIGINT AS clicked
    FROM (SELECT DISTINCT * FROM promo_links) JOIN keyed_roster ON alias = lower(trim(artist, ' '))
    WHERE stat_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, if(opened = 0, 0, round_even(10000::HUGEINT * clicked / opened, 0) / 100) AS conversion_rate FROM sums
