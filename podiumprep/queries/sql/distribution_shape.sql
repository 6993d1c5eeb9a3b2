-- uses: measured_values
WITH centred AS (
    SELECT *, value - avg(value) OVER (PARTITION BY measure, sex, sport) AS deviation
    FROM measured_values
    WHERE sex IN ('M', 'F') AND sport IS NOT NULL AND value IS NOT NULL
), shapes AS (
    SELECT measure, sex, sport, count(*) AS n, avg(value) AS mean_value, median(value) AS median,
           if(min(value) < max(value), avg(deviation ^ 3) / avg(deviation ^ 2) ^ 1.5, NULL) AS skew
    FROM centred
    GROUP BY measure, sex, sport
)
SELECT * REPLACE (if(abs(skew) < 1e-6, 0, skew) AS skew) FROM shapes
