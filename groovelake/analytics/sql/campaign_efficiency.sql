-- Conversion figures and mean daily return per campaign.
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
), days AS (
    SELECT campaign_id, stat_date, sum(spend_usd) AS spend, sum(purchase_value_usd) AS sales,
        sum(impressions) AS shown, sum(clicks) AS clicked, sum(amount) AS bought
    FROM current_ads d
    LEFT JOIN action_values a ON a.record_id = d.record_id AND action_type = 'offsite_conversion.fb_pixel_purchase'
    GROUP BY ALL
), campaigns AS (
    SELECT campaign_id, coalesce(sum(spend), 0)::DECIMAL(22, 2) AS spend_usd,
        coalesce(sum(shown), 0)::BIGINT AS impressions, coalesce(sum(clicked), 0)::BIGINT AS clicks,
        coalesce(sum(bought), 0)::BIGINT AS conversions,
        clicks / nullif(impressions, 0) AS ctr, spend_usd / nullif(clicks, 0) AS cpc,
        spend_usd / nullif(conversions, 0) AS cost_per_conversion, conversions / nullif(clicks, 0) AS conversion_rate,
        avg(coalesce(sales, 0) / nullif(spend, 0)) AS mean_roas
    FROM days GROUP BY campaign_id
)
SELECT * EXCLUDE (place), CASE WHEN place <= 5 AND mean_roas IS NOT NULL THEN place::INT END AS top_rank,
    coalesce(round(mean_roas, 9) < 2, false) AS needs_optimizing
FROM (SELECT *, row_number() OVER (ORDER BY round(mean_roas, 9) DESC NULLS LAST, campaign_id) AS place FROM campaigns)
