-- uses: etl_clean_athletes country_labels
WITH stages AS (
    SELECT if(l.noc IS NULL, 'None', l.team) AS team, e.noc, season,
           coalesce(medal, 'None') AS medal, false AS cleaned
    FROM athlete_events e LEFT JOIN country_labels l ON l.noc = e.noc
    UNION ALL
    SELECT team, noc, season, medal, true FROM etl_clean_athletes
)
SELECT column_name, category, count(*) FILTER (NOT cleaned) AS entry_count,
       count(*) FILTER (cleaned) AS cleaned_count,
       count(category) OVER (PARTITION BY column_name) AS distinct_count
FROM stages UNPIVOT INCLUDE NULLS (category FOR column_name IN (team, noc, season, medal))
GROUP BY column_name, category
