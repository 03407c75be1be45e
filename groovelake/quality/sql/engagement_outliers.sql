-- Current short-video days with an engagement rate above one half.
WITH video AS (
    SELECT * REPLACE (
        nullif(trim(artist, ' '), '') AS artist,
        TRY_CAST(regexp_extract(stat_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS stat_date
    )
    FROM video_days
), current_video AS (
    SELECT * FROM video WHERE artist IS NOT NULL AND stat_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY artist, stat_date ORDER BY processed_at DESC, record_id DESC) = 1
)
SELECT *, reactions / if(video_views = 0, 1, video_views) AS engagement_rate,
    video_views > 0 AND reactions > video_views AS impossible
FROM (
    SELECT artist, stat_date, record_id, coalesce(video_views, 0) AS video_views,
        coalesce(likes, 0) + coalesce(comments, 0) + coalesce(shares, 0) AS reactions
    FROM current_video
)
WHERE engagement_rate > 0.5
