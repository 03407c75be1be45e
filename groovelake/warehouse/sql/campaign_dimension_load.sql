-- Campaigns with their latest attributes and the artist and track in their names.
WITH campaigns AS (
    SELECT campaign_id, min(stat_date) AS start_date, max(stat_date) AS end_date,
        last(campaign_name ORDER BY extracted_at, record_id) FILTER (campaign_name IS NOT NULL) AS campaign_name,
        last(objective ORDER BY extracted_at, record_id) FILTER (objective IS NOT NULL) AS objective,
        last(status ORDER BY extracted_at, record_id) FILTER (status IS NOT NULL) AS status
    FROM ad_days GROUP BY campaign_id
), pieces AS (
    SELECT *, trim(split_part(campaign_name, ' - ', 1), ' ') AS first_piece,
        trim(split_part(campaign_name, ' - ', 2), ' ') AS second_piece
    FROM campaigns
)
SELECT campaign_id, campaign_name, objective,
    CASE WHEN upper(status) IN ('ACTIVE', 'PAUSED', 'COMPLETED') THEN upper(status) END AS status,
    start_date, end_date,
    CASE WHEN contains(campaign_name, ' - ') AND first_piece <> '' AND first_piece NOT ILIKE 'the %' THEN
        coalesce(r.artist_name, first_piece)
    END AS artist_name,
    CASE WHEN lower(second_piece) NOT IN ('', 'streaming', 'broad', 'techno', 'hard trance', 'broad spotify') THEN
        second_piece
    END AS track_title
FROM pieces LEFT JOIN artist_roster r ON r.alias = lower(first_piece)
