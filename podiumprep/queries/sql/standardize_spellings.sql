-- uses: entries
SELECT * REPLACE (
    CASE lower(trim(sex)) WHEN 'f' THEN 'F' WHEN 'm' THEN 'M' ELSE sex END AS sex,
    CASE lower(trim(season)) WHEN 'summer' THEN 'Summer' WHEN 'winter' THEN 'Winter'
                             ELSE season END AS season,
    CASE lower(trim(medal)) WHEN 'gold' THEN 'Gold' WHEN 'silver' THEN 'Silver'
                            WHEN 'bronze' THEN 'Bronze' WHEN 'none' THEN 'None'
                            ELSE medal END AS medal,
    upper(trim(noc)) AS noc)
FROM entries
