-- Streams in the first 7 and 28 days of every track.
WITH named_lines AS (
    SELECT t.*, coalesce(r.artist_name, trim(t.artist, ' ')) AS artist_name
    FROM royalty_lines t LEFT JOIN artist_roster r ON r.alias = lower(trim(t.artist, ' '))
    WHERE trim(t.artist, ' ') <> ''
), sales AS (
    SELECT artist_name, lower(trim(title, ' ')) AS track, sale_date, coalesce(quantity, 0) AS quantity,
        min(sale_date) OVER (PARTITION BY artist_name, track) AS released_on
    FROM named_lines WHERE sale_date < DATE '2025-07-01' AND track <> ''
)
SELECT artist_name, track, released_on,
    sum(quantity) FILTER (sale_date - released_on < 7)::BIGINT AS first_week_streams,
    sum(quantity) FILTER (sale_date - released_on < 28)::BIGINT AS launch_streams,
    sum(quantity)::BIGINT AS total_streams,
    launch_streams / least(28, DATE '2025-07-01' - released_on) AS streams_per_day
FROM sales
GROUP BY artist_name, track, released_on
