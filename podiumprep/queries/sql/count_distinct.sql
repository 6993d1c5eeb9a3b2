-- uses: entries
WITH counts AS (
    UNPIVOT (SELECT [count(DISTINCT COLUMNS(*)), count(DISTINCT [COLUMNS(*)])] FROM entries)
    ON COLUMNS(*)
)
SELECT name AS column_name, value[1] AS distinct_present, value[2] AS distinct_with_missing
FROM counts
