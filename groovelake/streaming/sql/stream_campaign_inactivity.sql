-- Spells of seven or more days in which a campaign had no data.
WITH days AS (
    SELECT *, lead(stat_date) OVER (PARTITION BY campaign_id ORDER BY stat_date) AS resumed_on
    FROM (SELECT DISTINCT campaign_id, stat_date FROM ad_days WHERE stat_date <= DATE '2025-06-30')
)
SELECT campaign_id, stat_date AS last_data_day, stat_date + 7 AS inactive_from,
    coalesce(resumed_on, DATE '2025-07-01') - stat_date - 1 AS idle_days, resumed_on
FROM days
WHERE idle_days >= 7
