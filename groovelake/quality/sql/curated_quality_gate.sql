-- The findings and the verdict for each short-video delivery.
WITH dated AS (
    SELECT * REPLACE (nullif(trim(artist, ' '), '') AS artist),
        TRY_CAST(regexp_extract(stat_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS day
    FROM (SELECT DISTINCT * FROM video_days)
), compared AS (
    SELECT *, count(day) OVER (PARTITION BY artist, processed_at, day) AS same_day,
        day - lag(day) OVER (PARTITION BY artist, processed_at ORDER BY day) AS step
    FROM dated
)
SELECT artist, processed_at, count(*) AS row_count,
    count(*) FILTER (
        artist IS NULL OR stat_date IS NULL OR video_views + profile_views + likes + comments + shares IS NULL
    ) AS null_rows,
    count(*) FILTER (stat_date IS NOT NULL AND day IS NULL) AS bad_date_rows,
    count(*) FILTER (same_day > 1) AS duplicate_rows,
    count(*) FILTER (video_views < 0 OR profile_views < 0 OR likes < 0 OR comments < 0 OR shares < 0) AS negative_rows,
    count(*) FILTER (video_views > 0 AND likes + comments + shares > video_views) AS overengaged_rows,
    make_timestamp(epoch_us(processed_at))::DATE - max(day) AS staleness_days,
    coalesce(
        null_rows + bad_date_rows + duplicate_rows + negative_rows + overengaged_rows = 0 AND staleness_days <= 7, false
    ) AS passed,
    count(*) FILTER (step > 30) AS date_gaps,
    coalesce(lower(artist) IN (SELECT alias FROM artist_roster), false) AS known_artist
FROM compared
GROUP BY artist, processed_at
