-- Spellings that credit several artists, under one name per line-up.
WITH spellings AS (
    SELECT spelling,
        regexp_split_to_array(spelling, '(?i) (?:&|x|and|with|featuring|feat\.?|ft\.?) |,') AS pieces,
        regexp_extract_all(spelling, '(?i) (?:&|x|and|with|featuring|feat\.?|ft\.?) |,') AS joins
    FROM (SELECT artist AS spelling FROM royalty_lines UNION SELECT artist_name FROM artist_roster)
), credits AS (
    SELECT runs.*, artist_name
    FROM (
        SELECT spelling, opens, closes,
            trim(array_to_string([pieces[i] || if(i < closes, joins[i], '') FOR i IN generate_series(opens, closes)], ''), ' ')
                AS credit
        FROM spellings, generate_series(1, len(pieces)) AS a(opens), generate_series(opens, len(pieces)) AS b(closes)
    ) AS runs LEFT JOIN artist_roster ON alias = lower(credit)
    WHERE credit <> ''
), teams AS (
    SELECT spelling FROM credits WHERE opens = closes GROUP BY spelling HAVING count(DISTINCT artist_name) > 1
), acts AS (
    SELECT * FROM credits WHERE opens = closes OR artist_name IS NOT NULL AND artist_name NOT IN (FROM teams)
), line_ups AS (
    SELECT spelling, list_sort(list(DISTINCT coalesce(artist_name, credit))) AS names
    FROM acts AS own
    WHERE NOT EXISTS (
        FROM acts WHERE spelling = own.spelling AND opens <= own.opens AND closes >= own.closes
            AND closes - opens > own.closes - own.opens
    )
    GROUP BY spelling HAVING len(names) > 1
), roster_line_ups AS (
    SELECT names, min(spelling) AS listed_name
    FROM line_ups WHERE spelling IN (SELECT artist_name FROM artist_roster) GROUP BY names
)
SELECT artist AS raw_name, coalesce(listed_name, array_to_string(names, ' & ')) AS collaboration,
    len(names)::INT AS members, listed_name IS NOT NULL AS listed, count(*) AS line_count
FROM royalty_lines JOIN line_ups ON spelling = artist LEFT JOIN roster_line_ups USING (names)
GROUP BY ALL
