-- uses: entries
SELECT * REPLACE (round_even(age, 0) AS age, round_even(height, 0) AS height,
                  round_even(weight, 0) AS weight)
FROM entries
