-- uses: staged_values
SELECT s.stage, s.measure, count(v.stage) - count(value) AS null_count, count(value) AS n,
       avg(value) AS mean_value, stddev_samp(value) AS std_dev, quantile_cont(value, 0.25) AS q1,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
FROM (SELECT stage, unnest(['age', 'height', 'weight']) AS measure
      FROM unnest(['raw', 'imputed']) t(stage)) s
LEFT JOIN staged_values v ON v.stage = s.stage AND v.measure = s.measure
GROUP BY ALL
