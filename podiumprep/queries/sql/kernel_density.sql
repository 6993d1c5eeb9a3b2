-- uses: staged_values
WITH spreads AS (
    SELECT stage, measure, count(value) AS n, stddev_samp(value) * n ^ -0.2 AS h,
           min(value) - 3 * h AS low, max(value) + 3 * h AS high
    FROM staged_values
    GROUP BY stage, measure
    HAVING min(value) < max(value)
), grid AS (
    SELECT *, low + point * (high - low) / 199 AS x
    FROM (SELECT *, unnest(range(200))::INT AS point FROM spreads)
), curves AS (
    SELECT stage, measure, point, x,
           sum(copies * exp(-0.5 * ((x - value) / h) ^ 2) / (n * h * sqrt(2 * pi()))) AS density
    FROM grid JOIN (SELECT *, count(*) AS copies FROM staged_values GROUP BY ALL)
         USING (stage, measure)
    GROUP BY ALL
)
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density) FROM curves
