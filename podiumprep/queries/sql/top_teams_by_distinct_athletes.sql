-- uses: sexed_entries
SELECT sex,
       row_number() OVER (PARTITION BY sex ORDER BY count(DISTINCT athlete_id) DESC, team)::INT
           AS place,
       team, count(DISTINCT athlete_id) AS athlete_count, count(*) AS entry_count
FROM sexed_entries
WHERE team IS NOT NULL
GROUP BY sex, team
QUALIFY place <= 20
