-- uses: entries
SELECT * FROM entries
QUALIFY row_number() OVER (PARTITION BY athlete_id
                           ORDER BY games_year, athlete_name, sex, age, height, weight, team, noc,
                                    games, season, city, sport, event_name, medal) = 1
