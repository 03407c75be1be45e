-- Statement lines and bank entries as transactions, keyed where artist and track are known.
WITH keyed_roster AS (
    SELECT alias, artist_name, dense_rank() OVER (ORDER BY artist_name) AS artist_id FROM artist_roster
), tracks AS (
    SELECT artist_id AS owner, title_key, row_number() OVER (ORDER BY lower(artist_name), artist_id, title_key) AS track_id
    FROM (
        SELECT DISTINCT artist_id, artist_name, lower(trim(title, ' ')) AS title_key
        FROM royalty_lines JOIN keyed_roster ON alias = lower(trim(artist, ' '))
    )
    WHERE title_key <> ''
)
SELECT 'royalty' AS origin, line_id AS source_id, coalesce(reporting_date, DATE '2024-01-01') AS transaction_date,
    distributor AS platform, distributor || ' earnings for ' || coalesce(title, 'Unknown Track') AS description,
    earnings_usd::DECIMAL(19, 6) AS amount, 'USD' AS currency, 'Streaming Revenue' AS category,
    'Completed' AS status, coalesce(country, 'Unknown') AS country, artist_name, artist_id, track_id
FROM royalty_lines
LEFT JOIN keyed_roster ON alias = lower(trim(artist, ' '))
LEFT JOIN tracks ON owner = artist_id AND title_key = lower(trim(title, ' '))
WHERE earnings_usd <> 0
UNION ALL
SELECT 'bank', entry_id, coalesce(entry_date, DATE '2024-01-01'), 'bank', coalesce(description, 'Bank Transaction'),
    amount, coalesce(currency, 'USD'), coalesce(category, 'Business Expense'), coalesce(status, 'Posted'), 'US',
    NULL, NULL, NULL
FROM bank_entries
WHERE amount IS NOT NULL
