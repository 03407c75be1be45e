-- Video readings summed per channel and day.
WITH sums AS (
    SELECT trim(artist, ' ') AS artist, make_timestamp(epoch_us(observed_at))::DATE AS stat_date, count(*) AS videos,
        coalesce(sum(video_views), 0)::BIGINT AS video_views, coalesce(sum(likes), 0)::BIGINT AS likes,
        coalesce(sum(comments), 0)::BIGINT AS comments, coalesce(sum(shares), 0)::BIGINT AS shares,
        last(followers ORDER BY observed_at, video_id) FILTER (followers IS NOT NULL) AS followers
    FROM video_posts WHERE trim(artist, ' ') <> ''
    GROUP BY ALL
)
SELECT *,
    round_even(10000::HUGEINT * (likes + comments + shares) / if(video_views = 0, 1, video_views), 0) / 10000
        AS engagement_rate
FROM sums
