-- Short-video facts per roster artist and day.
WITH video AS (
    SELECT * REPLACE (
        nullif(trim(artist, ' '), '') AS artist,
        TRY_CAST(regexp_extract(stat_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS stat_date
    )
    FROM video_days
), current_video AS (
    SELECT * FROM video WHERE artist IS NOT NULL AND stat_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY artist, stat_date ORDER BY processed_at DESC, record_id DESC) = 1
), keyed_roster AS (
    SELECT alias, artist_name, dense_rank() OVER (ORDER BY artist_name) AS artist_id FROM artist_roster
), sums AS (
    SELECT artist_id, stat_date, artist_name, 'video' AS platform,
        coalesce(sum(video_views), 0)::BIGINT AS video_views,
        coalesce(sum(profile_views), 0)::BIGINT AS profile_views,
        coalesce(sum(likes), 0)::BIGINT AS likes, coalesce(sum(comments), 0)::BIGINT AS comments,
        coalesce(sum(shares), 0)::BIGINT AS shares
    FROM current_video JOIN keyed_roster ON alias = lower(artist)
    GROUP BY artist_id, stat_date, artist_name
)
SELECT *,
    round_even(10000::HUGEINT * (likes + comments + shares) / if(video_views = 0, 1, video_views), 0) / 10000
        AS engagement_rate
FROM sums
