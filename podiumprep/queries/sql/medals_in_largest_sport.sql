-- uses: etl_clean_athletes
SELECT * FROM etl_clean_athletes
WHERE medal <> 'None' AND sport IN (
    SELECT sport FROM etl_clean_athletes WHERE sport IS NOT NULL GROUP BY sport
    QUALIFY rank() OVER (ORDER BY count(athlete_name) DESC) = 1
)
