-- The latest ad row per ad set and day, with its standard pixel events.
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
), per_row AS (
    SELECT record_id, map(list(action_type), list(amount::BIGINT)) AS amounts FROM action_values GROUP BY record_id
)
SELECT campaign_id, adset_id, stat_date, campaign_name, coalesce(reach, 0) AS reach,
    coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks, coalesce(spend_usd, 0) AS spend_usd,
    coalesce(cpc, 0)::DECIMAL(12, 4) AS cpc,
    coalesce(status = 'ACTIVE' AND effective_status = 'ACTIVE', false) AS is_active,
    coalesce(amounts['offsite_conversion.fb_pixel_view_content'], 0) AS pixel_viewcontent,
    coalesce(amounts['offsite_conversion.fb_pixel_add_to_cart'], 0) AS pixel_addtocart,
    coalesce(amounts['offsite_conversion.fb_pixel_purchase'], 0) AS pixel_purchase,
    coalesce(amounts['offsite_conversion.fb_pixel_initiate_checkout'], 0) AS pixel_initiatecheckout,
    coalesce(amounts['offsite_conversion.fb_pixel_add_payment_info'], 0) AS pixel_addpaymentinfo,
    coalesce(amounts['offsite_conversion.fb_pixel_lead'], 0) AS pixel_lead,
    coalesce(amounts['offsite_conversion.fb_pixel_complete_registration'], 0) AS pixel_completeregistration,
    coalesce(amounts['link_click'], 0) AS pixel_linkclick,
    coalesce(amounts['post_engagement'], 0) AS pixel_postengagement,
    coalesce(amounts['onsite_conversion.messaging_conversation_started_7d'], 0) AS pixel_messagingstarted
FROM current_ads LEFT JOIN per_row USING (record_id)
