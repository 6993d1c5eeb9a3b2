-- uses: delivered_fields
WITH names AS (
    SELECT unnest(range(1, 16))::INT AS position,
           unnest(['athlete_id', 'athlete_name', 'sex', 'age', 'height', 'weight', 'team', 'noc',
                   'games', 'games_year', 'season', 'city', 'sport', 'event_name', 'medal'])
               AS column_name
), counts AS (
    SELECT position, column_name,
           count(f) - count(f[position]) AS null_count,
           count(*) FILTER (NOT regexp_full_match(f[position], '-?[0-9]+(\.[0-9]+)?'))
               AS non_numeric_count,
           bool_and(f[position] NOT LIKE '%.%' AND try_cast(f[position] AS BIGINT) IS NOT NULL)
               AS whole
    FROM names LEFT JOIN delivered_fields ON f IS NOT NULL
    GROUP BY position, column_name
)
SELECT position, column_name,
       CASE WHEN non_numeric_count > 0 THEN 'string' WHEN whole THEN 'bigint' ELSE 'double' END
           AS inferred_type,
       null_count, non_numeric_count
FROM counts
