-- Correlation of daily video views with the streams some days later.
WITH video AS (
    SELECT * REPLACE (
        nullif(trim(artist, ' '), '') AS artist,
        TRY_CAST(regexp_extract(stat_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS stat_date
    )
    FROM video_days
), current_video AS (
    SELECT * FROM video WHERE artist IS NOT NULL AND stat_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY artist, stat_date ORDER BY processed_at DESC, record_id DESC) = 1
), audience AS (
    SELECT * REPLACE (
        nullif(trim(artist, ' '), '') AS artist,
        TRY_CAST(regexp_extract(stat_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS stat_date
    )
    FROM audience_days
), named_audience AS (
    SELECT t.*, coalesce(r.artist_name, trim(t.artist, ' ')) AS artist_name
    FROM audience t LEFT JOIN artist_roster r ON r.alias = lower(trim(t.artist, ' '))
    WHERE trim(t.artist, ' ') <> ''
), current_audience AS (
    SELECT artist_name, stat_date, coalesce(listeners, 0) AS listeners, coalesce(streams, 0) AS streams,
        coalesce(followers, 0) AS followers
    FROM named_audience WHERE stat_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY artist_name, stat_date ORDER BY processed_at DESC, record_id DESC) = 1
), watched AS (
    SELECT coalesce(artist_name, artist) AS name, stat_date, coalesce(sum(video_views), 0) AS views
    FROM current_video LEFT JOIN artist_roster ON alias = lower(artist) GROUP BY name, stat_date
)
SELECT artist_name, (a.stat_date - w.stat_date)::INT AS lag_days, count(*) AS days,
    if(count(DISTINCT views) > 1 AND count(DISTINCT streams) > 1, corr(views, streams), NULL) AS correlation
FROM watched w JOIN current_audience a ON artist_name = name
WHERE lag_days IN (0, 1, 3, 7)
GROUP BY artist_name, lag_days
