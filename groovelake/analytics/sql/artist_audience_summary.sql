-- Audience totals per artist.
WITH audience AS (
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
)
SELECT artist_name, min(stat_date) AS first_date, max(stat_date) AS last_date, count(*) AS days,
    sum(streams)::BIGINT AS total_streams, sum(listeners)::BIGINT AS total_listeners,
    sum(followers)::BIGINT AS follower_days, max(listeners) AS max_listeners,
    row_number() OVER (ORDER BY sum(streams) DESC, artist_name) AS streams_rank
FROM current_audience
GROUP BY artist_name
