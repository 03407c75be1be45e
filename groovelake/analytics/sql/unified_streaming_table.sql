-- Statements and the audience feed in one standard table.
WITH audience AS (
    SELECT * REPLACE (
        nullif(trim(artist, ' '), '') AS artist,
        TRY_CAST(regexp_extract(stat_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS stat_date
    )
    FROM audience_days
), names AS (
    SELECT spelling, array_to_string(list_transform(
        regexp_extract_all(spelling, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
        lambda run: upper(run[1]) || lower(run[2:])
    ), '') AS artist_name
    FROM (SELECT trim(artist, ' ') AS spelling FROM royalty_lines UNION SELECT artist FROM audience)
    WHERE spelling <> ''
), sold AS (
    SELECT distributor AS platform, sale_date AS stat_date, artist_name, trim(title, ' ') AS track_name,
        regexp_replace(first(isrc ORDER BY line_id), '[^A-Za-z0-9]', '', 'g') AS track_code,
        coalesce(sum(quantity), 0)::BIGINT AS streams, coalesce(sum(earnings_usd), 0)::DECIMAL(28, 6) AS revenue_usd,
        1 AS precedence
    FROM royalty_lines JOIN names ON spelling = trim(artist, ' ') GROUP BY ALL
), heard AS (
    SELECT 'audience', stat_date, artist_name, NULL, NULL,
        coalesce(last(streams ORDER BY processed_at, record_id), 0), NULL, 2
    FROM audience JOIN names ON spelling = artist GROUP BY stat_date, artist_name
)
SELECT * EXCLUDE (precedence), year(stat_date)::INT AS stat_year, month(stat_date)::INT AS stat_month,
    (isodow(stat_date) - 1)::INT AS day_of_week
FROM (SELECT * FROM sold UNION ALL SELECT * FROM heard)
WHERE stat_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY platform, stat_date, artist_name, track_name ORDER BY precedence) = 1
