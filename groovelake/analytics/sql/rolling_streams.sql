-- Trailing 7-day and 28-day averages of daily streams.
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
SELECT d.artist_name, d.stat_date, d.streams,
    avg(b.streams) FILTER (d.stat_date - b.stat_date < 7) AS avg_7d,
    count(*) FILTER (d.stat_date - b.stat_date < 7) AS days_7d,
    avg(b.streams) AS avg_28d, count(*) AS days_28d
FROM current_audience d
JOIN current_audience b ON b.artist_name = d.artist_name AND d.stat_date - b.stat_date BETWEEN 0 AND 27
GROUP BY d.artist_name, d.stat_date, d.streams
