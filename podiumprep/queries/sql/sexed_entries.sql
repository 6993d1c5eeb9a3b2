-- The cleaned entries of either sex, with the sex spelt out again.
-- uses: etl_clean_athletes
SELECT *, if(sex_f = 1, 'F', 'M') AS sex FROM etl_clean_athletes WHERE sex_f + sex_m = 1
