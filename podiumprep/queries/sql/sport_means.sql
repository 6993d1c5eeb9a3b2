-- uses: entries
SELECT sex, sport, round_even(avg(height), 0) AS height, round_even(avg(weight), 0) AS weight
FROM entries
WHERE sex IN ('M', 'F') AND sport IS NOT NULL
GROUP BY sex, sport
