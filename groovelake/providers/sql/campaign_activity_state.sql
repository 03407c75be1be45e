-- Each campaign's streak of checks without data, worked out check by check.
WITH seen AS (
    SELECT DISTINCT account_id, campaign_id, make_timestamp(epoch_us(extracted_at))::DATE AS day FROM ad_days
), grid AS (
    SELECT account_id, campaign_id, c.day, bool_or(s.day = c.day) AS has_data, max(s.day) AS since
    FROM (SELECT DISTINCT account_id, day FROM seen) c JOIN seen s USING (account_id)
    WHERE s.day <= c.day
    GROUP BY account_id, campaign_id, c.day
), streaks AS (
    SELECT *, row_number() OVER (PARTITION BY account_id, campaign_id, since ORDER BY day) - 1 AS streak FROM grid
)
SELECT account_id, campaign_id, count(*) AS checks, max(day) FILTER (has_data) AS last_data_day,
    arg_max(streak, day) AS inactive_streak, max(streak) AS longest_streak, inactive_streak < 7 AS is_active
FROM streaks
GROUP BY account_id, campaign_id
