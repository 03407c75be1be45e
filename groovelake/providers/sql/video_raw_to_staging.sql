-- The short-video staging table after three loads behind a high-water mark per channel.
WITH video AS (
    SELECT * REPLACE (
        nullif(trim(artist, ' '), '') AS artist,
        TRY_CAST(regexp_extract(stat_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS stat_date
    )
    FROM video_days
), loads AS (
    SELECT *, CASE
        WHEN processed_at < TIMESTAMPTZ '2025-05-01 00:00:00+00' THEN 1
        WHEN processed_at < TIMESTAMPTZ '2025-06-01 00:00:00+00' THEN 2
        ELSE 3
    END AS load_run
    FROM video WHERE artist IS NOT NULL AND stat_date IS NOT NULL
)
SELECT artist, stat_date, record_id, coalesce(video_views, 0) AS video_views,
    coalesce(profile_views, 0) AS profile_views, coalesce(likes, 0) AS likes, coalesce(comments, 0) AS comments,
    coalesce(shares, 0) AS shares, coalesce(followers, 0) AS followers, load_run
FROM loads l
WHERE NOT EXISTS (
    SELECT 1 FROM loads e WHERE e.artist = l.artist AND e.load_run < l.load_run AND e.stat_date >= l.stat_date
)
QUALIFY row_number() OVER (PARTITION BY artist, stat_date ORDER BY processed_at DESC, record_id DESC) = 1
