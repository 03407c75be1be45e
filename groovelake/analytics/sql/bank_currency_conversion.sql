-- Bank entries in dollars, at the rate in force on their date.
WITH rated AS (
    SELECT entry_id, account_id, entry_date, amount, e.currency, category, rate_date, usd_rate
    FROM bank_entries e
    LEFT JOIN fx_rates r
        ON r.currency = e.currency AND r.currency <> 'USD' AND usd_rate IS NOT NULL AND amount IS NOT NULL
        AND rate_date <= coalesce(entry_date, 'infinity')
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY rate_date DESC) = 1
)
SELECT entry_id, amount, currency,
    CASE
        WHEN amount IS NULL OR currency IS NULL THEN 'incomplete' WHEN currency = 'USD' THEN 'usd'
        WHEN usd_rate IS NULL THEN 'no_rate' ELSE 'converted'
    END AS outcome,
    rate_date, usd_rate,
    if(currency = 'USD', amount, amount::DECIMAL(22, 2) * usd_rate)::DECIMAL(28, 8) AS amount_usd
FROM rated
