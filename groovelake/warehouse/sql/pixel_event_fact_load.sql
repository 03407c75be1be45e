-- Event counts per campaign and day.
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
)
SELECT campaign_id, stat_date,
    CASE action_type
        WHEN 'offsite_conversion.fb_pixel_view_content' THEN 'ViewContent'
        WHEN 'offsite_conversion.fb_pixel_add_to_cart' THEN 'AddToCart'
        WHEN 'offsite_conversion.fb_pixel_purchase' THEN 'Purchase'
        WHEN 'offsite_conversion.fb_pixel_initiate_checkout' THEN 'InitiateCheckout'
        WHEN 'offsite_conversion.fb_pixel_add_payment_info' THEN 'AddPaymentInfo'
        WHEN 'offsite_conversion.fb_pixel_lead' THEN 'Lead'
        WHEN 'offsite_conversion.fb_pixel_complete_registration' THEN 'CompleteRegistration'
        WHEN 'link_click' THEN 'LinkClick'
        WHEN 'post_engagement' THEN 'PostEngagement'
        WHEN 'onsite_conversion.messaging_conversation_started_7d' THEN 'MessagingStarted'
        ELSE action_type
    END AS event_type,
    sum(amount)::BIGINT AS event_count
FROM current_ads JOIN action_values USING (record_id)
GROUP BY ALL
