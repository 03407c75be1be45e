-- Tracks after two loads of statements; the second only inserts and fills gaps.
WITH named_lines AS (
    SELECT t.*, coalesce(r.artist_name, trim(t.artist, ' ')) AS artist_name
    FROM royalty_lines t LEFT JOIN artist_roster r ON r.alias = lower(trim(t.artist, ' '))
    WHERE trim(t.artist, ' ') <> ''
), loads AS (
    SELECT line_id, artist_name, trim(title, ' ') AS track_title,
        nullif(nullif(trim(isrc, ' '), ''), 'nan') AS isrc, nullif(nullif(trim(upc, ' '), ''), 'nan') AS upc,
        if(reporting_date < DATE '2025-01-01', 1, 2) AS load_run
    FROM named_lines WHERE track_title <> ''
)
SELECT artist_name, track_title, row_number() OVER (ORDER BY min(load_run), artist_name, track_title) AS track_id,
    first(isrc ORDER BY load_run, line_id) FILTER (isrc IS NOT NULL) AS isrc,
    first(upc ORDER BY load_run, line_id) FILTER (upc IS NOT NULL) AS upc,
    CASE
        WHEN min(load_run) = 2 THEN 'inserted'
        WHEN 2 IN (min(load_run) FILTER (isrc IS NOT NULL), min(load_run) FILTER (upc IS NOT NULL)) THEN 'filled'
        ELSE 'unchanged'
    END AS outcome
FROM loads
GROUP BY artist_name, track_title
