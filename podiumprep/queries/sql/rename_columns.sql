-- uses: entries
SELECT * RENAME (team AS country_name, noc AS country_code, city AS host_city) FROM entries
