WITH visits AS (
    SELECT DISTINCT from_address, timestamp::DATE AS day FROM chain_transactions WHERE timestamp IS NOT NULL
)
SELECT activity_date,
       count(DISTINCT from_address) FILTER (day = activity_date) AS dau,
       count(DISTINCT from_address) FILTER (day > activity_date - 7) AS wau,
       count(DISTINCT from_address) AS mau,
       100 * dau / greatest(mau, 1) AS stickiness_pct
FROM (SELECT DISTINCT day AS activity_date FROM visits)
JOIN visits ON day BETWEEN activity_date - 29 AND activity_date
GROUP BY activity_date
