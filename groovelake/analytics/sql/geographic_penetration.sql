-- Each country's share of an artist's streams beside its share of all streams.
WITH named_lines AS (
    SELECT t.*, coalesce(r.artist_name, trim(t.artist, ' ')) AS artist_name
    FROM royalty_lines t LEFT JOIN artist_roster r ON r.alias = lower(trim(t.artist, ' '))
    WHERE trim(t.artist, ' ') <> ''
), markets AS (
    SELECT artist_name, country, sum(quantity)::BIGINT AS streams,
        coalesce(sum(earnings_usd), 0)::DECIMAL(28, 6) AS revenue_usd
    FROM named_lines WHERE country IS NOT NULL GROUP BY artist_name, country HAVING streams > 0
), shares AS (
    SELECT *, streams / sum(streams) OVER (PARTITION BY artist_name) AS artist_share,
        sum(streams) OVER (PARTITION BY country) / sum(streams) OVER () AS catalogue_share
    FROM markets
)
SELECT *, artist_share / catalogue_share AS penetration,
    greatest(catalogue_share * sum(streams) OVER (PARTITION BY artist_name) - streams, 0) AS untapped_streams
FROM shares
