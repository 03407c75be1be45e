-- Ad spend against promotion-link results, per campaign.
WITH current_ads AS (
    SELECT * FROM ad_days WHERE stat_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY campaign_id, adset_id, stat_date ORDER BY extracted_at DESC, record_id DESC
    ) = 1
), sides AS (
    SELECT 'ads_only' AS side, campaign_id, spend_usd AS spend, clicks FROM current_ads
    UNION ALL BY NAME
    SELECT DISTINCT 'links_only' AS side, * FROM promo_links WHERE campaign_id IS NOT NULL
)
SELECT campaign_id, if(count(DISTINCT side) = 2, 'both', min(side)) AS coverage,
    coalesce(sum(spend), 0)::DECIMAL(22, 2) AS spend_usd, coalesce(sum(clicks), 0)::BIGINT AS ad_clicks,
    coalesce(sum(opened), 0)::BIGINT AS link_opens, coalesce(sum(clicked), 0)::BIGINT AS link_clicks,
    coalesce(sum(conversions), 0)::BIGINT AS link_conversions,
    CASE WHEN coverage = 'both' THEN spend_usd / nullif(link_clicks, 0) END AS cost_per_link_click,
    CASE WHEN coverage = 'both' THEN spend_usd / nullif(link_conversions, 0) END AS cost_per_conversion
FROM sides
GROUP BY campaign_id
