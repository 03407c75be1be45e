-- What the high-water mark accepts and drops, per channel.
WITH video AS (
    SELECT * REPLACE (
        nullif(trim(artist, ' '), '') AS artist,
        TRY_CAST(regexp_extract(stat_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS stat_date
    )
    FROM video_days
), judged AS (
    SELECT DISTINCT *, EXISTS (
        SELECT 1 FROM video e
        WHERE e.artist = v.artist AND e.processed_at < v.processed_at AND e.stat_date >= v.stat_date
    ) AS late
    FROM video v WHERE artist IS NOT NULL
)
SELECT artist, count(stat_date) FILTER (NOT late) AS accepted_rows, count(*) FILTER (late) AS late_rows,
    count(*) - count(stat_date) AS invalid_rows,
    count(DISTINCT stat_date) - count(DISTINCT stat_date) FILTER (NOT late) AS lost_days,
    max(stat_date) AS high_water_mark
FROM judged
GROUP BY artist
