-- Traffic sources ranked by conversion.
WITH sources AS (
    SELECT coalesce(nullif(lower(trim(traffic_source, ' ')), ''), 'unknown') AS traffic_source,
        coalesce(sum(clicked), 0)::BIGINT AS total_clicks, coalesce(sum(visitors), 0)::BIGINT AS total_visitors,
        avg(clicked / nullif(opened, 0)) AS click_rate, avg(conversions / nullif(clicked, 0)) AS conversion_rate
    FROM (SELECT DISTINCT * FROM promo_links) GROUP BY ALL
)
SELECT *, 0.4 * total_clicks + 0.35 * click_rate + 0.25 * conversion_rate AS performance_score,
    row_number() OVER (ORDER BY round(conversion_rate, 9) DESC NULLS LAST, traffic_source)::INT AS source_rank
FROM sources
