-- uses: etl_clean_athletes
WITH teams AS (
    SELECT sport, team, count(DISTINCT (games, event_name, noc, medal)) AS medal_count,
           count(*) AS medal_rows
    FROM etl_clean_athletes
    WHERE sport IS NOT NULL AND team IS NOT NULL AND medal <> 'None'
    GROUP BY ALL
)
SELECT sport, row_number() OVER (PARTITION BY sport ORDER BY medal_count DESC, team)::INT AS place,
       team, medal_count, medal_rows
FROM teams
QUALIFY place <= 20
