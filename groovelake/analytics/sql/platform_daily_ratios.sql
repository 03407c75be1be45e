-- Engagement and return on ad spend per platform and day.
WITH current_ads AS (
    SELECT * FROM ad_days WHERE stat_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY campaign_id, adset_id, stat_date ORDER BY extracted_at DESC, record_id DESC
    ) = 1
), action_values AS (
    SELECT record_id, a.action_type,
        sum(coalesce(TRY_CAST(regexp_extract(a.value, '^(-?\d+)(\.\d+)?$', 1) AS BIGINT), 0)) AS amount
    FROM (SELECT record_id, unnest(actions) AS a FROM (SELECT DISTINCT record_id, actions FROM ad_days))
    WHERE a.action_type IS NOT NULL
    GROUP BY ALL
), sums AS (
    SELECT platform, stat_date, coalesce(sum(amount), 0)::BIGINT AS interactions,
        coalesce(sum(impressions), 0)::BIGINT AS impressions,
        coalesce(sum(spend_usd), 0)::DECIMAL(22, 2) AS spend_usd,
        coalesce(sum(purchase_value_usd), 0)::DECIMAL(22, 2) AS revenue_usd
    FROM current_ads d LEFT JOIN action_values a ON a.record_id = d.record_id AND action_type = 'post_engagement'
    GROUP BY platform, stat_date
)
SELECT *, interactions / nullif(impressions, 0) AS engagement_rate,
    revenue_usd / nullif(spend_usd, 0) AS return_on_ad_spend
FROM sums
