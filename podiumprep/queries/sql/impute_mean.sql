-- uses: entries
SELECT * REPLACE (coalesce(age, round_even(avg(age) OVER (), 0)) AS age) FROM entries
