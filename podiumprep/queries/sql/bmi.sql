-- uses: entries
SELECT *, weight / nullif(height * height, 0) * 10000 AS bmi FROM entries
