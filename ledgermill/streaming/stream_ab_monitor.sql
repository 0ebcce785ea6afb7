SELECT experiment, arm, count(*) AS n,
       sum(value) AS value_sum, avg(value) AS value_mean, var_samp(value) AS value_variance
FROM ab_observations
WHERE arm IN ('control', 'treatment') AND NOT isnan(value)
GROUP BY ALL
