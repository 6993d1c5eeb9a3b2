-- uses: top_teams_in_largest_sport top_sports_by_bmi top_athletes_in_largest_sport
-- uses: top_teams_in_year top_teams_by_male_entries
SELECT 1 AS question, place, team AS label, medal_count::DOUBLE AS score
FROM top_teams_in_largest_sport
UNION ALL SELECT 2, * FROM top_sports_by_bmi
UNION ALL SELECT 3, * FROM top_athletes_in_largest_sport
UNION ALL SELECT 4, * FROM top_teams_in_year
UNION ALL SELECT 5, * FROM top_teams_by_male_entries
