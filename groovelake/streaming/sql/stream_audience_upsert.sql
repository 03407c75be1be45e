-- The current audience row of every handle and day.
WITH audience AS (
    SELECT * REPLACE (
        nullif(trim(artist, ' '), '') AS artist,
        TRY_CAST(regexp_extract(stat_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS stat_date
    )
    FROM audience_days
)
SELECT artist, stat_date, record_id, processed_at, coalesce(listeners, 0) AS listeners,
    coalesce(streams, 0) AS streams, coalesce(followers, 0) AS followers
FROM audience
WHERE artist IS NOT NULL AND stat_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY artist, stat_date ORDER BY processed_at DESC, record_id DESC) = 1
