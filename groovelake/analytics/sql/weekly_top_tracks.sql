-- The ten most streamed tracks of every week.
WITH named_lines AS (
    SELECT t.*, coalesce(r.artist_name, trim(t.artist, ' ')) AS artist_name
    FROM royalty_lines t LEFT JOIN artist_roster r ON r.alias = lower(trim(t.artist, ' '))
    WHERE trim(t.artist, ' ') <> ''
), weekly AS (
    SELECT date_trunc('week', sale_date)::DATE AS week_start, artist_name, lower(trim(title, ' ')) AS track,
        coalesce(sum(quantity), 0)::BIGINT AS streams, coalesce(sum(earnings_usd), 0)::DECIMAL(28, 6) AS revenue_usd
    FROM named_lines WHERE sale_date IS NOT NULL AND track <> '' GROUP BY ALL
)
SELECT week_start,
    row_number() OVER (PARTITION BY week_start ORDER BY streams DESC, artist_name, track)::INT AS chart_position,
    artist_name, track, streams, revenue_usd, sum(streams) OVER (PARTITION BY week_start)::BIGINT AS week_streams
FROM weekly
QUALIFY chart_position <= 10
