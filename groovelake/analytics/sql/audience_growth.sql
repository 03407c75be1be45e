-- Listeners and followers per artist and month, with their change.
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
), months AS (
    SELECT artist_name, date_trunc('month', stat_date)::DATE AS month_start, count(*) AS days,
        avg(listeners) AS daily_listeners, sum(streams) / nullif(sum(listeners), 0) AS streams_per_listener,
        last(followers ORDER BY stat_date) AS followers
    FROM current_audience GROUP BY artist_name, month_start
)
SELECT m.*, (m.daily_listeners - b.daily_listeners) / nullif(abs(b.daily_listeners), 0) AS listener_growth,
    m.followers - b.followers AS follower_change
FROM months m
LEFT JOIN months b ON b.artist_name = m.artist_name AND datediff('month', b.month_start, m.month_start) = 1
