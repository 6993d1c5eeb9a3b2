-- uses: entries sport_means sex_means etl_medal_table
WITH traced AS (
    SELECT e.*,
           CASE WHEN e.age IS NOT NULL THEN 'given' WHEN mean_age IS NOT NULL THEN 'overall_mean'
                ELSE 'missing' END AS age_source,
           CASE WHEN e.height IS NOT NULL THEN 'given' WHEN g.height IS NOT NULL THEN 'group_mean'
                WHEN s.height IS NOT NULL THEN 'sex_mean' ELSE 'missing' END AS height_source,
           CASE WHEN e.weight IS NOT NULL THEN 'given' WHEN g.weight IS NOT NULL THEN 'group_mean'
                WHEN s.weight IS NOT NULL THEN 'sex_mean' ELSE 'missing' END AS weight_source,
           CASE WHEN e.noc IN (SELECT noc FROM label_overrides) THEN 'override'
                WHEN e.noc IN (SELECT noc FROM noc_regions) THEN 'lookup'
                ELSE 'unknown' END AS team_source,
           [coalesce(e.age, mean_age), coalesce(e.height, g.height, s.height),
            coalesce(e.weight, g.weight, s.weight)] AS measures,
           t.noc IS NOT NULL AS published
    FROM (
        SELECT *, count(*) AS copies
        FROM (SELECT *, round_even(avg(age) OVER (), 0) AS mean_age FROM entries)
        GROUP BY ALL
    ) e
    LEFT JOIN sport_means g ON g.sex = e.sex AND g.sport = e.sport
    LEFT JOIN sex_means s ON s.sex = if(e.sport IS NOT NULL, e.sex, NULL)
    LEFT JOIN etl_medal_table t ON t.noc = e.noc AND t.games_year = e.games_year
)
SELECT * EXCLUDE (mean_age, measures, published),
       sum(copies) OVER (
           PARTITION BY athlete_id, athlete_name, if(sex IN ('F', 'M'), sex, NULL), measures, noc,
                        games, games_year, season, city, sport, event_name, coalesce(medal, 'None')
       )::BIGINT AS merged_rows,
       published
FROM traced
