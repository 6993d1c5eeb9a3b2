-- uses: group_fill_values
SELECT measure, sex, observed, count(*) AS sport_count,
       sum(row_count - observed_count)::BIGINT AS gap_count
FROM group_fill_values
GROUP BY ALL
