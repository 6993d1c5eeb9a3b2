-- uses: sport_means
WITH means AS (
    UNPIVOT sport_means ON height, weight INTO NAME measure VALUE value
), spreads AS (
    SELECT sex, measure, stddev_samp(value) * count(*) ^ -0.2 AS h,
           min(value) - 3 * h AS low, max(value) + 3 * h AS high
    FROM means
    GROUP BY sex, measure
    HAVING min(value) < max(value)
), grid AS (
    SELECT *, low + point * (high - low) / 199 AS x
    FROM (SELECT *, unnest(range(200))::INT AS point FROM spreads)
), curves AS (
    SELECT sex, measure, point, x,
           avg(exp(-0.5 * ((x - value) / h) ^ 2) / (h * sqrt(2 * pi()))) AS density
    FROM grid JOIN means USING (sex, measure)
    GROUP BY ALL
)
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density) FROM curves
