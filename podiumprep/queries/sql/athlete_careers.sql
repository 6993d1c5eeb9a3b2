-- uses: etl_clean_athletes
WITH counted AS (
    SELECT *, [games, event_name] AS start,
           count(athlete_name) OVER (PARTITION BY athlete_id, athlete_name) AS with_name,
           count(team) OVER (PARTITION BY athlete_id, team) AS with_team,
           count(sport) OVER (PARTITION BY athlete_id, sport) AS with_sport
    FROM etl_clean_athletes
)
SELECT athlete_id,
       first(athlete_name ORDER BY with_name DESC, athlete_name) AS athlete_name,
       first(team ORDER BY with_team DESC, team) AS team,
       first(sport ORDER BY with_sport DESC, sport) AS sport,
       min(games_year) AS first_year, max(games_year) AS last_year,
       count(DISTINCT games) AS games_count, count(DISTINCT start) AS start_count,
       count(DISTINCT start) FILTER (medal = 'Gold') AS gold,
       count(DISTINCT start) FILTER (medal = 'Silver') AS silver,
       count(DISTINCT start) FILTER (medal = 'Bronze') AS bronze,
       min(games_year) FILTER (medal IN ('Gold', 'Silver', 'Bronze')) AS first_medal_year
FROM counted
GROUP BY athlete_id
