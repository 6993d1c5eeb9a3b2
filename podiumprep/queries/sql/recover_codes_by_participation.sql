WITH defaults AS (
    SELECT DISTINCT games_year, s.country_name,
           coalesce((SELECT max(noc) FROM noc_regions WHERE region_name = s.country_name),
                    o.country_code, 'None') AS default_code
    FROM summer_medals s LEFT JOIN code_overrides o ON o.country_name = s.country_name
    WHERE s.country_code IS NULL
), used AS (
    SELECT noc, games_year, count(*) AS entry_count FROM athlete_events GROUP BY ALL
), best AS (
    SELECT d.*, coalesce(r.noc, default_code) AS best_code
    FROM defaults d
    LEFT JOIN noc_regions r ON r.region_name = d.country_name
    LEFT JOIN used u ON u.noc = r.noc AND u.games_year = d.games_year
    QUALIFY row_number() OVER (PARTITION BY d.games_year, d.country_name
                               ORDER BY coalesce(entry_count, 0) DESC, r.noc DESC) = 1
)
SELECT b.*, coalesce(entry_count, 0) AS entry_count
FROM best b LEFT JOIN used u ON u.noc = b.best_code AND u.games_year = b.games_year
