-- uses: etl_clean_athletes country_labels
WITH tallies AS (
    SELECT 'Summer' AS season, * FROM summer_medals
    UNION ALL BY NAME
    SELECT 'Winter' AS season, * FROM winter_medals
), hosts AS (
    SELECT season, games_year, host_country FROM tallies WHERE host_country IS NOT NULL
    GROUP BY season, games_year, host_country
    QUALIFY row_number() OVER (
        PARTITION BY season, games_year ORDER BY count(*) DESC, host_country) = 1
), codes AS (
    SELECT country_name, country_code FROM tallies WHERE country_code IS NOT NULL
    GROUP BY country_name, country_code
    QUALIFY row_number() OVER (PARTITION BY country_name ORDER BY count(*) DESC, country_code) = 1
), teams AS (
    SELECT season, games_year, team, count(*) AS entered, count(*) FILTER (medal <> 'None') AS won
    FROM etl_clean_athletes
    GROUP BY ALL
), held AS (
    SELECT season, games_year, host_country, awarded,
           CASE WHEN l.noc IS NOT NULL THEN l.team WHEN country_code IS NOT NULL THEN 'None' END
               AS host_team
    FROM hosts
    JOIN (SELECT season, games_year, sum(won) AS awarded FROM teams GROUP BY ALL)
        USING (season, games_year)
    LEFT JOIN codes ON country_name = host_country
    LEFT JOIN country_labels l ON l.noc = country_code
)
SELECT h.season, h.games_year, host_country, host_team, coalesce(entered, 0) AS entry_count,
       coalesce(won, 0) AS medal_rows, medal_rows / nullif(awarded, 0) AS home_share,
       (SELECT sum(guest.won) / nullif(sum(other.awarded), 0)
        FROM teams guest JOIN held other USING (season, games_year)
        WHERE guest.season = h.season AND guest.team = h.host_team
          AND other.host_team IS DISTINCT FROM guest.team) AS away_share
FROM held h
LEFT JOIN teams t ON t.season = h.season AND t.games_year = h.games_year AND t.team = h.host_team
