-- uses: sexed_entries
WITH compared AS (
    SELECT *, avg(height) OVER (PARTITION BY sex) AS usual_height,
           avg(weight) OVER (PARTITION BY sex) AS usual_weight
    FROM sexed_entries
)
SELECT sex, sport, count(*) AS entry_count, avg(height) AS mean_height, avg(weight) AS mean_weight,
       mean_height / nullif(max(usual_height), 0) AS height_ratio,
       mean_weight / nullif(max(usual_weight), 0) AS weight_ratio
FROM compared
WHERE sport IS NOT NULL
GROUP BY sex, sport
