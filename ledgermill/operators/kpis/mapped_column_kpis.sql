WITH payouts AS (
    SELECT provider, payer, TRY_CAST(gross_usd AS DECIMAL(24, 6)) AS amount,
           CASE WHEN regexp_full_match(paid_at,
                    '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
                THEN TRY_CAST(paid_at AS TIMESTAMPTZ)::DATE END AS day
    FROM offchain_payouts
), series AS (
    SELECT provider, max(day) - min(day) + 1 AS days, greatest(max(volume), if(count(*) < days, 0, NULL)) AS peak
    FROM (SELECT provider, day, coalesce(sum(amount), 0) AS volume FROM payouts WHERE day IS NOT NULL GROUP BY ALL)
    GROUP BY provider
)
SELECT p.provider,
       count(*) AS total_transactions,
       count(*) AS confirmed_transactions,
       0::BIGINT AS failed_transaction_count,
       0::DOUBLE AS total_fee_revenue_usd,
       round_even(coalesce(sum(amount), 0), 2)::DOUBLE AS total_volume_usd,
       round_even(quantile_cont(amount, 0.5), 2)::DOUBLE AS median_transaction_usd,
       count(*) FILTER (amount >= 10000) AS high_value_transaction_count,
       count(DISTINCT payer) AS total_unique_users,
       coalesce(max(days), 0) AS days_analyzed,
       round_even(max(peak), 2)::DOUBLE AS peak_daily_volume_usd
FROM payouts p
LEFT JOIN series s ON p.provider IS NOT DISTINCT FROM s.provider
GROUP BY p.provider
