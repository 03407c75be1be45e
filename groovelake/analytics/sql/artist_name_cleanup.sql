-- Every artist spelling in the statements with its clean form.
WITH stripped AS (
    SELECT artist AS raw_name, count(*) AS line_count,
        regexp_replace(artist, '^[\s\v]+|[\s\v]+$', '', 'g')
            .replace(' - Topic', '').replace(' (Official)', '').replace('VEVO', '') AS bare
    FROM royalty_lines GROUP BY artist
), cased AS (
    SELECT *, array_to_string(list_transform(
        regexp_extract_all(bare, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
        lambda run: upper(run[1]) || lower(run[2:])
    ), '') AS titled
    FROM stripped
)
SELECT raw_name,
    nullif((titled)
        .replace('Dj ', 'DJ ').replace('Mc ', 'MC ').replace('Ft. ', 'ft. ').replace('Feat. ', 'feat. ')
        .regexp_replace('[\s\v]+', ' ', 'g').trim(' '), '') AS clean_name,
    line_count
FROM cased
