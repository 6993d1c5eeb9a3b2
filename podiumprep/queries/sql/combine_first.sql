-- uses: entries profiles
SELECT e.* REPLACE (coalesce(e.athlete_id, p.athlete_id) AS athlete_id,
                    coalesce(e.athlete_name, p.athlete_name) AS athlete_name,
                    coalesce(e.sex, p.sex) AS sex,
                    coalesce(e.height, p.height) AS height,
                    coalesce(e.weight, p.weight) AS weight),
       p.birth_year
FROM entries e FULL JOIN profiles p ON p.athlete_id = e.athlete_id
