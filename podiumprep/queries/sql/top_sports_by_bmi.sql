-- uses: etl_features
SELECT row_number() OVER (ORDER BY round(avg(bmi), 9) DESC, sport)::INT AS place, sport,
       avg(bmi) AS avg_bmi
FROM etl_features
WHERE sport IS NOT NULL AND bmi IS NOT NULL
GROUP BY sport
QUALIFY place <= 20
