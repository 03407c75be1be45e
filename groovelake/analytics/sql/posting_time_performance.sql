-- Reach and engagement by weekday and hour of posting.
WITH timed_posts AS (
    SELECT *, coalesce(video_views, 0) AS views,
        coalesce(likes, 0) + coalesce(comments, 0) + coalesce(shares, 0) AS reactions,
        CASE WHEN regexp_full_match(
            posted_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?'
        ) THEN TRY_CAST(posted_at || if(length(posted_at) = 19, 'Z', '') AS TIMESTAMPTZ) END AS posted_utc
    FROM video_posts
), hours AS (
    SELECT (isodow(posted) - 1)::INT AS day_of_week, hour(posted)::INT AS hour_of_day, count(*) AS videos,
        sum(views) FILTER (followers > 0) / sum(followers) FILTER (followers > 0) AS views_per_follower,
        avg(reactions / if(views = 0, 1, views)) AS mean_engagement
    FROM (SELECT *, make_timestamp(epoch_us(posted_utc)) AS posted FROM timed_posts WHERE posted_utc IS NOT NULL)
    GROUP BY day_of_week, hour_of_day
)
SELECT *,
    row_number() OVER (
        PARTITION BY day_of_week ORDER BY views_per_follower DESC NULLS LAST, hour_of_day
    )::INT AS hour_rank
FROM hours
