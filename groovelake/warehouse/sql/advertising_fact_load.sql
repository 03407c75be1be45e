-- Advertising facts per campaign and day, numbered in the order in which two loads bring them.
WITH current_ads AS (
    SELECT * FROM ad_days WHERE stat_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY campaign_id, adset_id, stat_date ORDER BY extracted_at DESC, record_id DESC
    ) = 1
), sums AS (
    SELECT campaign_id, stat_date, coalesce(sum(spend_usd), 0)::DECIMAL(22, 2) AS spend_usd,
        coalesce(sum(impressions), 0)::BIGINT AS impressions, coalesce(sum(clicks), 0)::BIGINT AS clicks,
        coalesce(sum(reach), 0)::BIGINT AS reach, count(*) AS adsets
    FROM current_ads GROUP BY campaign_id, stat_date
), arrivals AS (
    SELECT campaign_id, stat_date, min(extracted_at) >= TIMESTAMPTZ '2025-06-15 00:00:00+00' AS late
    FROM ad_days GROUP BY campaign_id, stat_date
)
SELECT campaign_id, stat_date, row_number() OVER (ORDER BY late, campaign_id, stat_date) AS ad_performance_id,
    spend_usd, impressions, clicks, reach, adsets,
    if(clicks = 0, 0, round_even((10000 * spend_usd)::HUGEINT / clicks, 0) / 10000) AS cpc
FROM sums JOIN arrivals USING (campaign_id, stat_date)
