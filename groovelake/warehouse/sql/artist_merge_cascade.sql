-- The artists that remain once spellings have been merged under their roster names.
WITH facts AS (
    SELECT dense_rank() OVER (ORDER BY trim(artist, ' ')) AS first_id, coalesce(artist_name, trim(artist, ' ')) AS name,
        nullif(lower(trim(title, ' ')), '') AS track, earnings_usd
    FROM royalty_lines LEFT JOIN artist_roster ON alias = lower(trim(artist, ' '))
    WHERE trim(artist, ' ') <> ''
)
SELECT artist_id, name AS artist_name, count(DISTINCT first_id) AS spellings,
    count(DISTINCT (first_id, track)) FILTER (track IS NOT NULL) AS tracks_before, count(DISTINCT track) AS tracks_after,
    count(*) AS facts, count(*) FILTER (first_id <> artist_id) AS moved_facts,
    coalesce(sum(earnings_usd), 0)::DECIMAL(28, 6) AS earnings_usd
FROM (SELECT *, min(first_id) OVER (PARTITION BY name) AS artist_id FROM facts)
GROUP BY artist_id, name
