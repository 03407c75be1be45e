-- The share of filled cells per table, account and required column.
WITH cells AS (
    SELECT 'royalty_lines' AS table_name, account_id, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM royalty_lines)
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (sale_date, store, artist, title, isrc, country, quantity, earnings_usd)
    )
    UNION ALL
    SELECT 'bank_entries' AS table_name, account_id, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bank_entries)
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (entry_date, description, amount)
    )
    UNION ALL
    SELECT 'ad_days' AS table_name, account_id, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ad_days)
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (stat_date, campaign_name, impressions, clicks, spend_usd)
    )
)
SELECT *, min(status) OVER (PARTITION BY table_name, account_id) AS overall_status
FROM (
    SELECT table_name, account_id::BIGINT AS account_id, column_name, count(*) AS row_count,
        count(*) - count(cell) AS null_count, 1 - null_count / row_count AS completeness_rate,
        if(20 * null_count <= row_count, 'PASS', 'FAIL') AS status
    FROM cells
    GROUP BY table_name, account_id, column_name
)
