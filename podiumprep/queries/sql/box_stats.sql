-- uses: imputation_report staged_values
WITH judged AS (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM imputation_report LEFT JOIN staged_values USING (stage, measure)
)
SELECT stage, measure, n, q1, median, q3, min(value) FILTER (inside) AS whisker_low,
       max(value) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outlier_count
FROM judged
GROUP BY ALL
