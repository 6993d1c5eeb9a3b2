-- uses: delivered_lines
SELECT file_id, f[1]::BIGINT AS athlete_id, f[2] AS athlete_name, f[3] AS sex,
       f[4]::DOUBLE AS age, f[5]::DOUBLE AS height, f[6]::DOUBLE AS weight,
       f[7] AS team, f[8] AS noc, f[9] AS games, f[10]::INT AS games_year, f[11] AS season,
       f[12] AS city, f[13] AS sport, f[14] AS event_name, f[15] AS medal
FROM delivered_lines
WHERE reason IS NULL
