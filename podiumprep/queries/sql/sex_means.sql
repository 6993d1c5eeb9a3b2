-- The fallback means, taken after the sports' own means have been filled in.
-- uses: impute_group_mean
SELECT sex, round_even(avg(height), 0) AS height, round_even(avg(weight), 0) AS weight
FROM impute_group_mean
WHERE sex IN ('M', 'F')
GROUP BY sex
