-- Earnings against payouts, with a running balance per account.
WITH movements AS (
    SELECT account_id, date_trunc('month', reporting_date)::DATE AS month_start,
        coalesce(earnings_usd, 0)::DECIMAL(30, 6) - coalesce(fee_usd, 0) AS earned, 0 AS paid
    FROM royalty_lines
    UNION ALL
    SELECT account_id, date_trunc('month', entry_date)::DATE, 0, coalesce(amount, 0)
    FROM bank_entries
    WHERE category = 'Royalty Payout' AND coalesce(currency, 'USD') = 'USD' AND coalesce(status, 'Posted') = 'Posted'
)
SELECT account_id, month_start, sum(earned)::DECIMAL(30, 6) AS earned_usd, sum(paid)::DECIMAL(30, 6) AS paid_usd,
    sum(sum(earned - paid)) OVER (PARTITION BY account_id ORDER BY month_start)::DECIMAL(30, 6) AS balance_usd,
    balance_usd < 0 AS overpaid
FROM movements
WHERE month_start IS NOT NULL
GROUP BY account_id, month_start
