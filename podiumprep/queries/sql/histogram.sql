-- uses: measured_values
WITH present AS (
    SELECT sex, measure, value FROM measured_values
    WHERE sex IN ('M', 'F') AND measure <> 'age' AND value IS NOT NULL
), layouts AS (
    SELECT sex, measure, count(*) AS n, min(value) AS low, max(value) - min(value) AS span,
           nullif(quantile_cont(value, 0.75) - quantile_cont(value, 0.25), 0) AS iqr,
           if(span = 0, 1, ceil(greatest(log2(n) + 1, span * cbrt(n) / (2 * iqr))))::INT AS k
    FROM present
    GROUP BY sex, measure
), counts AS (
    SELECT sex, measure, if(span = 0, 0, least(floor((value - low) * k / span), k - 1))::INT AS bin,
           count(*) AS entry_count
    FROM present JOIN layouts USING (sex, measure)
    GROUP BY ALL
)
SELECT sex, measure, bin, low + bin * span / k AS lo, low + (bin + 1) * span / k AS hi,
       coalesce(entry_count, 0) AS entry_count
FROM (SELECT *, unnest(range(k))::INT AS bin FROM layouts)
LEFT JOIN counts USING (sex, measure, bin)
