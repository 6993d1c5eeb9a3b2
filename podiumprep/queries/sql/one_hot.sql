-- uses: entries
SELECT * EXCLUDE (sex), if(sex = 'F', 1, 0) AS sex_f, if(sex = 'M', 1, 0) AS sex_m FROM entries
