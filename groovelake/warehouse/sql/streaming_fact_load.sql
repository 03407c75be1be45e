-- Audience facts after two loads; a day stays as it was first loaded.
WITH audience AS (
    SELECT * REPLACE (
        nullif(trim(artist, ' '), '') AS artist,
        TRY_CAST(regexp_extract(stat_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS stat_date
    )
    FROM audience_days
), keyed_roster AS (
    SELECT alias, artist_name, dense_rank() OVER (ORDER BY artist_name) AS artist_id FROM artist_roster
)
SELECT artist_id, stat_date, artist_name, 'audience' AS platform, coalesce(listeners, 0) AS listeners,
    coalesce(streams, 0) AS streams, coalesce(followers, 0) AS followers,
    if(processed_at < TIMESTAMPTZ '2025-06-01 00:00:00+00', 1, 2) AS load_run
FROM audience JOIN keyed_roster ON alias = lower(artist)
WHERE stat_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY artist_id, stat_date ORDER BY load_run, processed_at DESC, record_id DESC) = 1
