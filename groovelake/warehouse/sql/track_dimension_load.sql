-- The track catalogue, in which an ISRC belongs to its first claimant, without the tracks of unknown artists.
WITH mentions AS (
    SELECT 1 AS source, line_id, artist, title, content_type, isrc, upc FROM royalty_lines
    UNION ALL BY NAME SELECT 2 AS source, artist, track AS title FROM promo_links
    UNION ALL BY NAME
    SELECT 3 AS source, split_part(campaign_name, ' - ', 1) AS artist, split_part(campaign_name, ' - ', 2) AS title
    FROM ad_days
    WHERE lower(trim(title, ' ')) NOT IN ('', 'streaming', 'broad', 'techno', 'hard trance', 'broad spotify')
), named AS (
    SELECT t.*, coalesce(r.artist_name, trim(t.artist, ' ')) AS artist_name
    FROM mentions t LEFT JOIN artist_roster r ON r.alias = lower(trim(t.artist, ' '))
    WHERE trim(t.artist, ' ') <> ''
), placed AS (
    SELECT artist_name, trim(title, ' ') AS track_title, trim(content_type, ' ') AS content_type,
        nullif(nullif(trim(isrc, ' '), ''), 'nan') AS isrc, nullif(nullif(trim(upc, ' '), ''), 'nan') AS upc,
        row_number() OVER (ORDER BY source, line_id, artist_name, track_title) AS place
    FROM named WHERE track_title <> ''
), artists AS (
    SELECT artist_name FROM artist_roster
    UNION SELECT artist_name FROM named WHERE source < 3 OR artist_name NOT ILIKE 'the %'
    UNION SELECT trim(artist, ' ') FROM (SELECT artist FROM audience_days UNION SELECT artist FROM video_days)
)
SELECT first(artist_name ORDER BY place) AS artist_name, first(track_title ORDER BY place) AS track_title,
    if(first(content_type ORDER BY place) = 'Album', 'Album', 'Song') AS content_type,
    first(isrc ORDER BY place) FILTER (isrc IS NOT NULL AND place = first_claim) AS isrc,
    first(upc ORDER BY place) FILTER (upc IS NOT NULL) AS upc
FROM (SELECT *, min(place) OVER (PARTITION BY isrc) AS first_claim FROM placed) c
GROUP BY lower(c.artist_name), lower(c.track_title)
HAVING first(c.artist_name ORDER BY place) IN (FROM artists)
