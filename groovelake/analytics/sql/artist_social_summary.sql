-- Short-video totals and follower growth per artist.
WITH video AS (
    SELECT * REPLACE (
        nullif(trim(artist, ' '), '') AS artist,
        TRY_CAST(regexp_extract(stat_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS stat_date
    )
    FROM video_days
), current_video AS (
    SELECT * FROM video WHERE artist IS NOT NULL AND stat_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY artist, stat_date ORDER BY processed_at DESC, record_id DESC) = 1
), named_video AS (
    SELECT t.*, coalesce(r.artist_name, trim(t.artist, ' ')) AS artist_name
    FROM current_video t LEFT JOIN artist_roster r ON r.alias = lower(trim(t.artist, ' '))
    WHERE trim(t.artist, ' ') <> ''
), artist_days AS (
    SELECT artist_name, stat_date,
        coalesce(sum(video_views), 0)::BIGINT AS video_views,
        coalesce(sum(profile_views), 0)::BIGINT AS profile_views,
        coalesce(sum(likes), 0)::BIGINT AS likes, coalesce(sum(comments), 0)::BIGINT AS comments,
        coalesce(sum(shares), 0)::BIGINT AS shares,
        coalesce(last(followers ORDER BY processed_at, record_id) FILTER (followers IS NOT NULL), 0) AS followers
    FROM named_video
    GROUP BY artist_name, stat_date
), curated AS (
    SELECT * EXCLUDE (followers), year(stat_date)::INT AS stat_year,
        round_even(10000::HUGEINT * (likes + comments + shares) / if(video_views = 0, 1, video_views), 0) / 10000
            AS engagement_rate,
        followers,
        greatest(followers - lag(followers) OVER (PARTITION BY artist_name ORDER BY stat_date), 0) AS new_followers
    FROM artist_days
), sums AS (
    SELECT artist_name, count(*) AS days, sum(video_views)::BIGINT AS total_views, sum(likes)::BIGINT AS total_likes,
        sum(new_followers)::BIGINT AS total_new_followers, avg(engagement_rate) AS avg_engagement_rate,
        sum(shares) / nullif(total_views, 0) AS share_rate,
        sum(profile_views) / nullif(total_views, 0) AS profile_visit_rate,
        arg_min(followers, stat_date) AS start_followers, arg_max(followers, stat_date) AS end_followers,
        round_even(1000::HUGEINT * (end_followers - start_followers) / nullif(start_followers, 0), 0) / 10 AS growth_pct
    FROM curated GROUP BY artist_name
)
SELECT *, row_number() OVER (ORDER BY total_views DESC, artist_name) AS views_rank FROM sums
