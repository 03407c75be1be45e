-- The distribution of the four daily ad measures.
WITH current_ads AS (
    SELECT * FROM ad_days WHERE stat_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY campaign_id, adset_id, stat_date ORDER BY extracted_at DESC, record_id DESC
    ) = 1
), readings AS (
    SELECT unnest(['impressions', 'clicks', 'spend_usd', 'reach']) AS measure,
        unnest([impressions::DOUBLE, clicks::DOUBLE, spend_usd::DOUBLE, reach::DOUBLE]) AS x
    FROM (SELECT * FROM current_ads UNION ALL BY NAME SELECT NULL AS record_id)
)
SELECT measure, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std_dev, min(x) AS min_value,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM readings
GROUP BY measure
