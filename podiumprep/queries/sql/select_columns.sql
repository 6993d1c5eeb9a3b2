-- uses: entries
SELECT sex, sport, height, weight FROM entries
