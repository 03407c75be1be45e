-- Monthly reach and engagement per hashtag.
WITH timed_posts AS (
    SELECT *, coalesce(video_views, 0) AS views,
        coalesce(likes, 0) + coalesce(comments, 0) + coalesce(shares, 0) AS reactions,
        CASE WHEN regexp_full_match(
            posted_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?'
        ) THEN TRY_CAST(posted_at || if(length(posted_at) = 19, 'Z', '') AS TIMESTAMPTZ) END AS posted_utc
    FROM video_posts
), tagged AS (
    SELECT DISTINCT video_id, views, reactions, unnest(string_split(lower(hashtags), ' ')) AS hashtag,
        date_trunc('month', make_timestamp(epoch_us(posted_utc))::DATE)::DATE AS month_start
    FROM timed_posts WHERE posted_utc IS NOT NULL
), months AS (
    SELECT hashtag, month_start, count(*) AS videos, sum(views)::BIGINT AS total_views,
        sum(reactions) / nullif(total_views, 0) AS engagement_rate
    FROM tagged WHERE hashtag LIKE '#_%' GROUP BY hashtag, month_start
)
SELECT m.*, m.total_views / nullif(p.total_views, 0) - 1 AS views_growth
FROM months m LEFT JOIN months p ON p.hashtag = m.hashtag AND p.month_start = m.month_start - INTERVAL 1 MONTH
