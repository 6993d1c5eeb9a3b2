-- uses: measured_values sex_means
SELECT measure, sex, sport, count(*) AS row_count, count(value) AS observed_count,
       count(value) > 0 AS observed, avg(value) AS mean_value,
       coalesce(round_even(avg(value), 0), max(if(measure = 'height', m.height, m.weight)))
           AS fill_value
FROM measured_values JOIN sex_means m USING (sex)
WHERE measure <> 'age' AND sport IS NOT NULL
GROUP BY measure, sex, sport
