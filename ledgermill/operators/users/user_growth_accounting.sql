WITH visits AS (
    SELECT DISTINCT from_address, date_trunc('week', timestamp)::DATE AS week
    FROM chain_transactions
    WHERE status = 'confirmed' AND timestamp IS NOT NULL AND from_address IS NOT NULL
), states AS (
    SELECT week_start, from_address,
           bool_or(week = week_start) AS now,
           bool_or(week = week_start - 7) AS last_week,
           bool_or(week < week_start) AS ever
    FROM (SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week_start FROM visits)
    JOIN visits ON week <= week_start
    GROUP BY ALL
)
SELECT week_start,
       count(*) FILTER (now) AS active_users,
       count(*) FILTER (now AND NOT ever) AS new_users,
       count(*) FILTER (now AND last_week) AS retained_users,
       count(*) FILTER (now AND ever AND NOT last_week) AS returning_users,
       count(*) FILTER (last_week AND NOT now) AS lapsed_users
FROM states
GROUP BY ALL
