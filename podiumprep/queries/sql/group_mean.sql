-- uses: entries
SELECT sport, avg(age) AS mean_age, avg(height) AS mean_height, avg(weight) AS mean_weight
FROM entries
WHERE sport IS NOT NULL
GROUP BY sport
