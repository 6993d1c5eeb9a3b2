-- uses: impute_group_mean sex_means
SELECT e.* REPLACE (coalesce(e.height, m.height) AS height, coalesce(e.weight, m.weight) AS weight)
FROM impute_group_mean e LEFT JOIN sex_means m ON m.sex = if(e.sport IS NOT NULL, e.sex, NULL)
