WITH recovered AS (
    SELECT * REPLACE (coalesce(country_code,
                               (SELECT max(noc) FROM noc_regions WHERE region_name = country_name),
                               'None') AS country_code)
    FROM summer_medals
)
SELECT r.* REPLACE (
    coalesce(nullif(r.country_code, 'None'), o.country_code, 'None') AS country_code)
FROM recovered r LEFT JOIN code_overrides o ON o.country_name = r.country_name
