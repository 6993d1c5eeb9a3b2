-- uses: entries country_labels
SELECT e.*, concat_ws(',',
    if(sex IN ('M', 'F'), NULL, 'sex'),
    if(season IN ('Summer', 'Winter'), NULL, 'season'),
    if(medal NOT IN ('Gold', 'Silver', 'Bronze', 'None'), 'medal', NULL),
    if(l.region_name IS NULL, 'noc', NULL),
    if(games_year IS NULL OR sport IS NULL, 'keys', NULL),
    if(age <= 0 OR height <= 0 OR weight <= 0, 'measures', NULL)) AS failed_rules
FROM entries e LEFT JOIN country_labels l ON l.noc = e.noc
WHERE failed_rules <> ''
