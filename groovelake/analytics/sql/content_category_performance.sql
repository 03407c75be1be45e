-- Views, engagement, completion and viral score per category.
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
SELECT content_category, count(*) AS videos, sum(views)::BIGINT AS total_views,
    round_even(10000::HUGEINT * total_views / videos, 0) / 10000 AS mean_views, median(views) AS median_views,
    round_even(avg(engagement_rate), 4) AS mean_engagement,
    round_even((10000 * sum(completion_rate))::HUGEINT / count(completion_rate), 0) / 10000 AS mean_completion,
    round_even(avg(viral_score), 4) AS mean_viral_score
FROM scored_posts
WHERE content_category IS NOT NULL
GROUP BY content_category
