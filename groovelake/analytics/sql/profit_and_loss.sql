-- Revenue, expenses and net result per account and currency.
WITH booked AS (
    SELECT account_id, 'USD' AS currency, earnings_usd::DECIMAL(19, 6) AS amount
    FROM royalty_lines WHERE earnings_usd <> 0
    UNION ALL SELECT account_id, coalesce(currency, 'USD'), amount FROM bank_entries WHERE amount IS NOT NULL
)
SELECT account_id, currency, count(*) AS transactions, sum(greatest(amount, 0))::DECIMAL(29, 6) AS revenue,
    sum(greatest(-amount, 0))::DECIMAL(29, 6) AS expenses, (revenue - expenses)::DECIMAL(29, 6) AS net
FROM booked
GROUP BY account_id, currency
