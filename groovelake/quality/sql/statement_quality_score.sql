-- Five quality shares per statement and their weighted sum.
SELECT account_id, distributor, reporting_date, count(*) AS line_count,
    avg(if(sale_date IS NULL OR store IS NULL OR quantity IS NULL, 0, 1)) AS completeness,
    coalesce(
        avg((earnings_usd BETWEEN 0.001 * quantity AND 0.01 * quantity)::INT)
            FILTER (quantity > 0 AND earnings_usd > 0),
        1
    ) AS accuracy,
    count(DISTINCT row(
        sale_date, store, artist, title, isrc, upc, content_type, country, quantity, earnings_usd, fee_usd
    )) / line_count AS consistency,
    avg(if(reporting_date - sale_date BETWEEN 0 AND 90, 1, 0)) AS timeliness,
    avg(if(quantity < 0 OR earnings_usd < 0, 0, 1)) AS validity,
    0.25 * completeness + 0.30 * accuracy + 0.20 * consistency + 0.15 * timeliness + 0.10 * validity AS quality_score
FROM royalty_lines
GROUP BY account_id, distributor, reporting_date
