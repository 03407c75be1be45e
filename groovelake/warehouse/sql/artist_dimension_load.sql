-- The roster's artists, then all others that a source mentions.
WITH audience AS (
    SELECT * REPLACE (
        nullif(trim(artist, ' '), '') AS artist,
        TRY_CAST(regexp_extract(stat_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS stat_date
    )
    FROM audience_days
), named_audience AS (
    SELECT t.*, coalesce(r.artist_name, trim(t.artist, ' ')) AS artist_name
    FROM audience t LEFT JOIN artist_roster r ON r.alias = lower(trim(t.artist, ' '))
    WHERE trim(t.artist, ' ') <> ''
), mentions AS (
    SELECT artist FROM royalty_lines UNION SELECT artist FROM audience_days
    UNION SELECT artist FROM video_days UNION SELECT artist FROM promo_links
    UNION SELECT split_part(campaign_name, ' - ', 1) AS artist FROM ad_days
    WHERE contains(campaign_name, ' - ') AND trim(artist, ' ') NOT ILIKE 'the %'
), named AS (
    SELECT t.*, coalesce(r.artist_name, trim(t.artist, ' ')) AS artist_name
    FROM mentions t LEFT JOIN artist_roster r ON r.alias = lower(trim(t.artist, ' '))
    WHERE trim(t.artist, ' ') <> ''
), members AS (
    SELECT artist_name, min(load_run) AS load_run
    FROM (SELECT artist_name, 1 AS load_run FROM artist_roster UNION SELECT artist_name, 2 FROM named)
    GROUP BY artist_name
)
SELECT row_number() OVER (ORDER BY load_run, artist_name) AS artist_id, artist_name, load_run, (
    SELECT first(audience_id ORDER BY stat_date, record_id) FROM named_audience a
    WHERE a.artist_name = m.artist_name AND stat_date IS NOT NULL AND audience_id IS NOT NULL
) AS audience_id
FROM members m
