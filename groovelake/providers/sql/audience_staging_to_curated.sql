-- The latest audience row of every tracked artist and day.
WITH audience AS (
    SELECT * REPLACE (
        nullif(trim(artist, ' '), '') AS artist,
        TRY_CAST(regexp_extract(stat_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS stat_date
    )
    FROM audience_days
)
SELECT artist_name, stat_date, coalesce(listeners, 0) AS listeners, coalesce(streams, 0) AS streams,
    coalesce(followers, 0) AS followers, audience_id, source_file, processed_at
FROM audience JOIN artist_roster ON alias = lower(artist)
WHERE tracked AND stat_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY artist_name, stat_date ORDER BY processed_at DESC, record_id DESC) = 1
