-- An artist's daily streams and link clicks during each campaign and in the 28 days before it.
WITH spans AS (
    SELECT campaign_id, min(stat_date) AS start_date, max(stat_date) AS end_date,
        last(campaign_name ORDER BY extracted_at, record_id) FILTER (campaign_name IS NOT NULL) AS name,
        trim(split_part(name, ' - ', 1), ' ') AS artist
    FROM ad_days GROUP BY campaign_id
), campaigns AS (
    SELECT campaign_id, coalesce(artist_name, artist) AS artist_name, start_date, end_date
    FROM spans LEFT JOIN artist_roster ON alias = lower(artist)
    WHERE contains(name, ' - ') AND artist <> '' AND artist NOT ILIKE 'the %' AND start_date IS NOT NULL
), responses AS (
    SELECT coalesce(artist_name, trim(artist, ' ')) AS name, day, streams, clicks
    FROM (
        SELECT artist, sale_date AS day, coalesce(quantity, 0) AS streams, NULL AS clicks FROM royalty_lines
        UNION ALL
        SELECT artist, stat_date, NULL, coalesce(clicked, 0) FROM (SELECT DISTINCT * FROM promo_links)
    ) LEFT JOIN artist_roster ON alias = lower(trim(artist, ' '))
), sums AS (
    SELECT campaigns.*,
        min(day) FILTER (streams IS NOT NULL) AS sold_from, max(day) FILTER (streams IS NOT NULL) AS sold_to,
        min(day) FILTER (clicks IS NOT NULL) AS linked_from, max(day) FILTER (clicks IS NOT NULL) AS linked_to,
        coalesce(sum(streams) FILTER (day BETWEEN start_date - 28 AND start_date - 1), 0) AS streams_before,
        coalesce(sum(streams) FILTER (day BETWEEN start_date AND end_date), 0) AS streams_during,
        coalesce(sum(clicks) FILTER (day BETWEEN start_date - 28 AND start_date - 1), 0) AS clicks_before,
        coalesce(sum(clicks) FILTER (day BETWEEN start_date AND end_date), 0) AS clicks_during
    FROM campaigns LEFT JOIN responses ON name = artist_name
    GROUP BY ALL
)
SELECT campaign_id, artist_name, start_date, end_date,
    len([1 FOR n IN range(1, 29) IF start_date - n::INT BETWEEN sold_from AND sold_to])::INT AS streams_days_before,
    if(sold_to IS NULL, 0, greatest(least(end_date, sold_to) - greatest(start_date, sold_from) + 1, 0))::INT
        AS streams_days_during,
    streams_before / nullif(streams_days_before, 0) AS daily_streams_before,
    streams_during / nullif(streams_days_during, 0) AS daily_streams_during,
    if(streams_days_before >= 7, (daily_streams_during - daily_streams_before) / nullif(abs(daily_streams_before), 0), NULL)
        AS streams_lift,
    len([1 FOR n IN range(1, 29) IF start_date - n::INT BETWEEN linked_from AND linked_to])::INT AS link_clicks_days_before,
    if(linked_to IS NULL, 0, greatest(least(end_date, linked_to) - greatest(start_date, linked_from) + 1, 0))::INT
        AS link_clicks_days_during,
    clicks_before / nullif(link_clicks_days_before, 0) AS daily_link_clicks_before,
    clicks_during / nullif(link_clicks_days_during, 0) AS daily_link_clicks_during,
    if(
        link_clicks_days_before >= 7,
        (daily_link_clicks_during - daily_link_clicks_before) / nullif(abs(daily_link_clicks_before), 0),
        NULL
    ) AS link_clicks_lift
FROM sums
