-- uses: fill_constant
SELECT * FROM fill_constant WHERE COLUMNS(*) IS NOT NULL
