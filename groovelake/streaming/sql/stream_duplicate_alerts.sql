-- One alert per ad set and day that arrived more than once.
SELECT json_object('campaign_id', campaign_id, 'adset_id', adset_id, 'stat_date', stat_date)::VARCHAR AS natural_key,
    if(count(*) = 1, 'identical', 'conflicting') AS severity, sum(copies)::BIGINT AS row_count
FROM (SELECT * EXCLUDE (record_id, extracted_at), count(*) AS copies FROM ad_days GROUP BY ALL)
GROUP BY campaign_id, adset_id, stat_date
HAVING row_count > 1
