-- Posting time in UTC, engagement and viral score per video.
WITH timed_posts AS (
    SELECT *, coalesce(video_views, 0) AS views,
        coalesce(likes, 0) + coalesce(comments, 0) + coalesce(shares, 0) AS reactions,
        CASE WHEN regexp_full_match(
            posted_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?'
        ) THEN TRY_CAST(posted_at || if(length(posted_at) = 19, 'Z', '') AS TIMESTAMPTZ) END AS posted_utc
    FROM video_posts
), scored_posts AS (
    SELECT *, (epoch_us(observed_at) - epoch_us(posted_utc)) / 3600e6 AS hours_live,
        reactions / if(views = 0, 1, views) AS engagement_rate,
        CASE WHEN posted_utc IS NOT NULL THEN
            0.4 * views / greatest(hours_live, 1) + 35 * engagement_rate + 12.5 * completion_rate
        END AS viral_score
    FROM timed_posts
)
SELECT video_id, posted_utc, year(day)::INT AS posted_year, month(day)::INT AS posted_month,
    (isodow(day) - 1)::INT AS day_of_week, hours_live, engagement_rate, viral_score
FROM (SELECT *, make_timestamp(epoch_us(posted_utc))::DATE AS day FROM scored_posts)
