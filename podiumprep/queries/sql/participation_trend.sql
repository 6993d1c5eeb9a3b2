-- uses: etl_clean_athletes
WITH dated AS (
    SELECT *, games_year = min(games_year) OVER (PARTITION BY season, athlete_id) AS is_new
    FROM etl_clean_athletes
    WHERE games_year IS NOT NULL AND season IN ('Summer', 'Winter')
)
SELECT season, games_year, count(*) AS entry_count, count(DISTINCT athlete_id) AS athlete_count,
       count(DISTINCT athlete_id) FILTER (is_new) AS new_athletes,
       count(DISTINCT team) AS team_count, count(DISTINCT sport) AS sport_count,
       avg(sex_f) AS female_share,
       count(*) - lag(count(*)) OVER (PARTITION BY season ORDER BY games_year) AS entry_change
FROM dated
GROUP BY season, games_year
