-- uses: delivered_fields
SELECT *,
       CASE WHEN f IS NULL THEN 'shape'
            WHEN list_bool_or([NOT regexp_full_match(x, '-?[0-9]+') FOR x IN [f[1], f[10]]])
              OR list_bool_or([NOT regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?') FOR x IN f[4:6]])
              OR f[1] IS NOT NULL AND try_cast(f[1] AS BIGINT) IS NULL
              OR f[10] IS NOT NULL AND try_cast(f[10] AS INT) IS NULL THEN 'number'
       END AS reason
FROM delivered_fields
