-- uses: imputed_entries country_labels
SELECT DISTINCT
    e.* EXCLUDE (sex) REPLACE (CASE WHEN l.noc IS NULL THEN 'None' ELSE l.team END AS team,
                               coalesce(medal, 'None') AS medal),
    (sex IS NOT DISTINCT FROM 'F')::INT AS sex_f,
    (sex IS NOT DISTINCT FROM 'M')::INT AS sex_m
FROM imputed_entries e LEFT JOIN country_labels l ON l.noc = e.noc
