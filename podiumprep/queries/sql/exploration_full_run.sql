-- Recovery leaves no code missing, so only the other columns can make a tally incomplete.
WITH summer_medals AS (
    SELECT * FROM summer_medals WHERE COLUMNS(* EXCLUDE (country_code)) IS NOT NULL
)
SELECT * FROM (
    -- include: five_answers
)
