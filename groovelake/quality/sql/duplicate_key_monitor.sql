-- Repeated natural keys per table and severity.
WITH keys AS (
    SELECT 'video_days' AS table_name, count(*) AS copies,
        count(DISTINCT row(video_views, profile_views, likes, comments, shares, followers)) AS versions
    FROM video_days GROUP BY artist, stat_date
    UNION ALL
    SELECT 'audience_days' AS table_name, count(*) AS copies,
        count(DISTINCT row(audience_id, listeners, streams, followers)) AS versions
    FROM audience_days GROUP BY artist, stat_date
    UNION ALL
    SELECT 'ad_days' AS table_name, count(*) AS copies,
        count(DISTINCT row(
            account_id, campaign_name, platform, objective, status, effective_status, reach, impressions, clicks,
            spend_usd, cpc, ctr, purchase_value_usd, actions
        )) AS versions
    FROM ad_days GROUP BY campaign_id, adset_id, stat_date
    UNION ALL
    SELECT 'royalty_lines' AS table_name, count(*) AS copies,
        count(DISTINCT row(
            distributor, reporting_date, isrc, upc, content_type, quantity, earnings_usd, fee_usd
        )) AS versions
    FROM royalty_lines GROUP BY account_id, sale_date, store, artist, title, country
    UNION ALL
    SELECT 'bank_entries' AS table_name, count(*) AS copies,
        count(DISTINCT row(amount, currency, category, status)) AS versions
    FROM bank_entries GROUP BY account_id, entry_date, description
)
SELECT t.table_name, s.severity, count(k.copies) AS alerts, coalesce(sum(k.copies), 0)::BIGINT AS duplicate_rows,
    coalesce(max(k.copies), 0) AS largest_group
FROM (SELECT unnest(['video_days', 'audience_days', 'ad_days', 'royalty_lines', 'bank_entries']) AS table_name) t
JOIN (SELECT unnest(['identical', 'conflicting']) AS severity) s ON true
LEFT JOIN keys k
    ON k.table_name = t.table_name AND k.copies > 1 AND if(k.versions = 1, 'identical', 'conflicting') = s.severity
GROUP BY ALL
