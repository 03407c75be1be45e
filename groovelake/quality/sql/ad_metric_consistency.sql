-- How far each campaign's reported rates stray from its counts.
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
SELECT campaign_id,
    avg(abs(spend_usd / clicks - cpc) / cpc) FILTER (clicks > 0 AND cpc > 0) AS cpc_deviation,
    avg(abs(100::HUGEINT * clicks / impressions - ctr) / ctr) FILTER (impressions > 0 AND ctr > 0) AS ctr_deviation,
    count(*) FILTER (coalesce(amount, 0) > coalesce(clicks, 0)) AS excess_rows,
    (if(cpc_deviation < 0.05, 1, 0) + if(ctr_deviation < 0.05, 1, 0) + if(excess_rows = 0, 1, 0)) / 3 AS score
FROM current_ads d
LEFT JOIN action_values a ON a.record_id = d.record_id AND action_type = 'offsite_conversion.fb_pixel_purchase'
GROUP BY campaign_id
