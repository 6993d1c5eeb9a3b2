-- uses: staged_values
WITH present AS (
    SELECT * FROM staged_values WHERE value IS NOT NULL
), layouts AS (
    SELECT stage, measure, count(*) AS n, min(value) AS low, max(value) - min(value) AS span,
           quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr,
           least(50, CASE WHEN span = 0 THEN 1 WHEN iqr = 0 THEN floor(sqrt(n))
                          ELSE ceil(span * cbrt(n) / (2 * iqr)) END)::INT AS k
    FROM present
    GROUP BY stage, measure
), counts AS (
    SELECT stage, measure, count(*) AS found,
           if(span = 0, 0, least(floor((value - low) * k / span), k - 1))::INT AS bin
    FROM present JOIN layouts USING (stage, measure)
    GROUP BY ALL
)
SELECT stage, measure, bin, low + bin * span / k AS lo, low + (bin + 1) * span / k AS hi,
       coalesce(found, 0) AS entry_count, entry_count / nullif(n * (hi - lo), 0) AS density
FROM (SELECT *, unnest(range(k))::INT AS bin FROM layouts)
LEFT JOIN counts USING (stage, measure, bin)
