-- uses: etl_clean_athletes etl_medal_table
SELECT noc, games_year,
       CASE WHEN athlete_id IS NULL THEN 'no_entries' WHEN t.noc IS NULL THEN 'no_tally'
            ELSE 'matched' END AS status,
       count(athlete_id) AS entry_count, count(*) FILTER (medal <> 'None') AS medal_rows
FROM etl_clean_athletes FULL JOIN etl_medal_table t USING (noc, games_year)
GROUP BY ALL
