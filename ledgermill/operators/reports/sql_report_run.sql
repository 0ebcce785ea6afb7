WITH payments AS (
    SELECT from_address, chain, timestamp::DATE AS day, TRY_CAST(amount_usd AS DECIMAL(24, 6)) AS amount,
           min(timestamp::DATE) OVER (PARTITION BY from_address) AS cohort
    FROM chain_transactions
    WHERE status = 'confirmed'
), report_rows AS (
    SELECT 'daily_revenue' AS name, sum(amount)::DOUBLE AS volume FROM payments GROUP BY day, chain
    UNION ALL
    SELECT 'user_cohorts', round(sum(amount), 2) FROM payments GROUP BY cohort
    UNION ALL
    (SELECT 'compliance_risk_tiers', round(sum(amount), 2)
     FROM payments WHERE amount >= 10000 GROUP BY from_address ORDER BY sum(amount) DESC LIMIT 100)
    UNION ALL
    SELECT 'window_metrics', amount FROM payments
)
SELECT report, count(name) AS row_count, coalesce(sum(volume), 0) AS volume_usd
FROM (VALUES ('daily_revenue'), ('user_cohorts'), ('compliance_risk_tiers'), ('window_metrics')) reports(report)
LEFT JOIN report_rows ON name = report
GROUP BY report
