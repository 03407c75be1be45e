-- Daily campaign figures for the newest day and the 28 before it.
WITH campaign_days AS (
    SELECT * FROM ad_days WHERE stat_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY campaign_id, stat_date ORDER BY extracted_at DESC, record_id DESC) = 1
), action_values AS (
    SELECT record_id, a.action_type,
        sum(coalesce(TRY_CAST(regexp_extract(a.value, '^(-?\d+)(\.\d+)?$', 1) AS BIGINT), 0)) AS amount
    FROM (SELECT record_id, unnest(actions) AS a FROM (SELECT DISTINCT record_id, actions FROM ad_days))
    WHERE a.action_type IS NOT NULL
    GROUP BY ALL
)
SELECT stat_date, campaign_id, campaign_name, coalesce(reach, 0) AS reach,
    (round_even((10000 * coalesce(cpc, 0))::BIGINT / 100, 0) / 100)::DECIMAL(12, 2) AS cpc,
    coalesce(spend_usd, 0) AS spend_usd, coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks,
    (SELECT coalesce(sum(amount), 0)::BIGINT FROM action_values a WHERE a.record_id = d.record_id) AS event_total
FROM campaign_days d
WHERE stat_date >= (SELECT max(stat_date) - 28 FROM ad_days)
