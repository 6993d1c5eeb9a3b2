-- uses: entries imputed_entries
SELECT 'raw' AS stage, * FROM entries UNION ALL SELECT 'imputed', * FROM imputed_entries
