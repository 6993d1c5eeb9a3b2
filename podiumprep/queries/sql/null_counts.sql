-- uses: entries
WITH counts AS (
    SELECT 'athlete_events' AS dataset, *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*))] FROM entries) ON COLUMNS(*))
    UNION ALL SELECT 'noc_regions', *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*))] FROM noc_regions) ON COLUMNS(*))
    UNION ALL SELECT 'summer_medals', *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*))] FROM summer_medals) ON COLUMNS(*))
    UNION ALL SELECT 'winter_medals', *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*))] FROM winter_medals) ON COLUMNS(*))
)
SELECT dataset, ordinal_position::INT AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                      ELSE lower(data_type) END AS column_type,
       value[1] AS row_count, value[1] - value[2] AS null_count
FROM counts JOIN information_schema.columns ON table_name = dataset AND column_name = name
