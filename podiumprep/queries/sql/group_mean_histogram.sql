-- uses: sport_means
WITH means AS (
    UNPIVOT sport_means ON height, weight INTO NAME measure VALUE value
), layouts AS (
    SELECT sex, measure, count(*) AS n, min(value) AS low, max(value) - min(value) AS span,
           quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr,
           least(50, CASE WHEN span = 0 THEN 1 WHEN iqr = 0 THEN floor(sqrt(n))
                          ELSE ceil(span * cbrt(n) / (2 * iqr)) END)::INT AS k
    FROM means
    GROUP BY sex, measure
), counts AS (
    SELECT sex, measure, count(*) AS found,
           if(span = 0, 0, least(floor((value - low) * k / span), k - 1))::INT AS bin
    FROM means JOIN layouts USING (sex, measure)
    GROUP BY ALL
)
SELECT sex, measure, bin, low + bin * span / k AS lo, low + (bin + 1) * span / k AS hi,
       coalesce(found, 0) AS sport_count, sport_count / nullif(n * (hi - lo), 0) AS density
FROM (SELECT *, unnest(range(k))::INT AS bin FROM layouts)
LEFT JOIN counts USING (sex, measure, bin)
