-- uses: entries imputed_entries etl_clean_athletes etl_attach_regions etl_features
WITH counts AS (
    SELECT 'raw' AS stage, *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*))] FROM entries) ON COLUMNS(*))
    UNION ALL SELECT 'imputed', *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*))] FROM imputed_entries) ON COLUMNS(*))
    UNION ALL SELECT 'cleaned', *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*))] FROM etl_clean_athletes) ON COLUMNS(*))
    UNION ALL SELECT 'regions', *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*))] FROM etl_attach_regions) ON COLUMNS(*))
    UNION ALL SELECT 'final', *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*))] FROM etl_features) ON COLUMNS(*))
)
SELECT stage, name AS column_name, value[1] AS row_count, value[1] - value[2] AS null_count
FROM counts
