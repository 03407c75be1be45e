-- Gaps of more than 30 days in each artist's dates.
WITH video AS (
    SELECT * REPLACE (
        nullif(trim(artist, ' '), '') AS artist,
        TRY_CAST(regexp_extract(stat_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS stat_date
    )
    FROM video_days
), audience AS (
    SELECT * REPLACE (
        nullif(trim(artist, ' '), '') AS artist,
        TRY_CAST(regexp_extract(stat_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS stat_date
    )
    FROM audience_days
), dates AS (
    SELECT 'video_days' AS table_name, artist, stat_date AS day FROM video
    UNION ALL SELECT 'audience_days', artist, stat_date FROM audience
    UNION ALL SELECT 'royalty_lines', artist, sale_date FROM royalty_lines
), named AS (
    SELECT t.*, coalesce(r.artist_name, trim(t.artist, ' ')) AS artist_name
    FROM dates t LEFT JOIN artist_roster r ON r.alias = lower(trim(t.artist, ' '))
    WHERE trim(t.artist, ' ') <> ''
)
SELECT table_name, artist_name, lag(day) OVER (PARTITION BY table_name, artist_name ORDER BY day) AS gap_from,
    day AS gap_to, gap_to - gap_from AS gap_days
FROM (SELECT DISTINCT table_name, artist_name, day FROM named WHERE day IS NOT NULL)
QUALIFY gap_days > 30
