"""Small synthetic input tables covering edge cases: ties, missing values and malformed text."""

import csv
import io
import math
import random
from datetime import UTC, datetime, timedelta

from podiumprep.schemas import ENTRY_COLUMNS
from tests.support import make_medal_tally

NAMES = [
    "Ana Vel",
    "ANA VEL",
    "Ana Vel ",
    " Bo",
    'Cy "Q" Dee',
    "Dee, Jr",
    "back\\slash",
    "end\\",
    '\\"',
    '"',
    '""',
    "two\nlines",
    "bare\rreturn",
    "both\r\nends",
    "Zoë",
    "Zoe\u0308",
    "\U0002001eﾏ",
    "\uffee",
    "#hash",
    "None",
    "nan",
    "NA",
    "",
    " ",
    None,
]
CODES = [
    "AAA",
    "AAB",
    "AAZ",
    "BBB",
    "CCC",
    "DDD",
    "EEE",
    "FFF",
    "ZZZ",
    "aaa",
    "AAA ",
    "None",
    None,
]
SPORTS = [
    "Running",
    "Running",
    "running",
    "Ice.Dance",
    "Ice Dance",
    "Row`ing",
    "Unmeasured",
    None,
]
YEARS = [1988, 1992, 2012, 2016, 2016, None]

REGIONS = [
    ("AAA", "Aland", None),
    ("AAB", "Aland", "a second code"),
    ("AAZ", "Aland", "a former code"),
    ("BBB", "Borduria, East", None),
    ("CCC", None, None),
    ("DDD", "nan", None),
    ("EEE", None, "NA"),
    ("GGG", "Gondal", None),
]
LABEL_OVERRIDES = [
    ("EEE", "Exiles", "Exiles/No Region"),
    ("FFF", "Freedonia", "Freedonia"),
    ("AAB", "Aland B", "Gondal"),
]
CODE_OVERRIDES = [("Free State", "FFF"), ("Aland", "AAA")]
SUMMER_TALLIES = [
    make_medal_tally(2016, "Aland", None, 5),
    make_medal_tally(2016, "Borduria, East", None, None),
    make_medal_tally(2016, "Free State", None, 2),
    make_medal_tally(2016, "Nowhere", None, 3),
    make_medal_tally(2016, "Elsewhere", None, 4),
    make_medal_tally(2016, "nan", None, 6, city=None),
    make_medal_tally(2012, "Free State", "None", 7),
    make_medal_tally(2012, "Aland", "AAA", 1, 2, 3),
    make_medal_tally(2012, "Aland", "AAA", 1, 2, 3),
    make_medal_tally(2012, "Aland", "AAA", 1, 3, 0, city=None),
    make_medal_tally(2012, "Aland", "AAA", None, 9, 9),
    make_medal_tally(2012, "Old Aland", "AAZ", 2),
    make_medal_tally(1992, "Aland", "AAA", 1),
    make_medal_tally(1992, "Ceeland", "CCC", 1),
    make_medal_tally(2020, "Gondal", "GGG", 1),
]
WINTER_TALLIES = [
    make_medal_tally(1992, "Aland", "AAA", 9),
    make_medal_tally(1988, "Exiles", "EEE", 2),
    make_medal_tally(1988, "Exiles", "EEE", 2, None),
    make_medal_tally(1988, "Old Aland", "ZZZ", 1),
]
MALFORMED_LINES = [
    '7,"never closed,F,20,170,60,T,AAA,G,2016,Summer,C,S,E,Gold',
    '7,"closed"early,F,20,170,60,T,AAA,G,2016,Summer,C,S,E,Gold',
    "7,too few",
    "7,N,F,20,170,60,T,AAA,G,2016,Summer,C,S,E,Gold,too many",
    "7,N,F,20,178 cm,60,T,AAA,G,2016,Summer,C,S,E,Gold",
    "7,N,F,2e1,170,60,T,AAA,G,2016,Summer,C,S,E,Gold",
    "7,N,F,20,170,60,T,AAA,G,3000000000,Summer,C,S,E,Gold",
    "7.0,N,F,20,170,60,T,AAA,G,2016,Summer,C,S,E,Gold",
    " ",
    "",
]


def generate_tables(seed=7, size=400):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    entries = [_random_entry(rng) for _ in range(size)]
    entries += rng.choices(entries, k=size // 10) + entries[:1] * (size // 4)
    entries += [{**row, "team": "Relabelled"} for row in entries[: size // 20]]
    return {
        "athlete_events": entries,
        "athlete_profiles": [
            _random_profile(rng, athlete_id) for athlete_id in range(30, 80)
        ],
        "entry_updates": _random_updates(rng, entries, size // 2),
        "entry_files": [
            _random_delivery(rng, file_id, size // 10) for file_id in range(9)
        ]
        + [(9, "header.csv", ",".join(ENTRY_COLUMNS)), (10, "nothing.csv", "")],
        "noc_regions": REGIONS,
        "summer_medals": SUMMER_TALLIES,
        "winter_medals": WINTER_TALLIES,
        "label_overrides": LABEL_OVERRIDES,
        "code_overrides": CODE_OVERRIDES,
    }


def _random_measure(rng, low, high):
    valid_value = rng.randrange(2 * low, 2 * high) / 2
    return rng.choices(
        [valid_value, None, math.nan, 0.0, -3.0, 3.0 * high], [60, 20, 5, 1, 1, 1]
    )[0]


def _random_entry(rng):
    year = rng.choice(YEARS)
    sport = rng.choice(SPORTS)
    season = rng.choice(
        ["Summer", "Summer", "Winter", "Winter", "summer", "Winter ", None]
    )
    return {
        "athlete_id": rng.choice([*range(60), 2**63 - 1, -5]),
        "athlete_name": rng.choice(NAMES),
        "sex": rng.choice([*"MMMFFFmU", "F ", None]),
        "age": _random_measure(rng, 15, 35),
        "height": None if sport == "Unmeasured" else _random_measure(rng, 160, 190),
        "weight": None if sport == "Row`ing" else _random_measure(rng, 50, 90),
        "team": rng.choice(
            ["Aland", "Aland-1", "aland ", "Gondal", "Club, The", "nan", "", None]
        ),
        "noc": rng.choice(CODES),
        "games": f"{year} {season}" if year and season else None,
        "games_year": year,
        "season": season,
        "city": rng.choice(["Port", "Port", "Vale", None]),
        "sport": sport,
        "event_name": rng.choice(["Sprint", "Relay, Team", "Long", None]),
        "medal": rng.choice(
            ["Gold", "Silver", "Bronze", "None", "gold", "Bronze ", None, None]
        ),
    }


def _random_profile(rng, athlete_id):
    row = _random_entry(rng)
    birth_year = rng.choice([1970, 1990, None])
    return (
        athlete_id,
        row["athlete_name"],
        row["sex"],
        birth_year,
        row["height"],
        row["weight"],
    )


def _random_updates(rng, entries, count):
    updates = []
    for update_id in range(count):
        target = rng.choice(entries[: count // 3 + 1])
        recorded_at = datetime(2017, 1, 1, tzinfo=UTC) + timedelta(
            hours=12 * rng.randrange(5)
        )
        recorded_at -= timedelta(microseconds=rng.randrange(2))
        delay = timedelta(hours=rng.choice([0, 1, 200]), microseconds=rng.randrange(2))
        updates.append(
            {
                **_random_entry(rng),
                "update_id": update_id,
                "recorded_at": recorded_at,
                "received_at": recorded_at + delay,
                "withdrawn": rng.random() < 0.2,
                "athlete_id": target["athlete_id"],
                "games": target["games"] or "2018 Winter",
                "event_name": target["event_name"] or "New",
            }
        )
    resent_updates = [
        {**update, "update_id": count + update["update_id"]} for update in updates[:10]
    ]
    return updates + resent_updates + rng.choices(updates, k=count // 5)


def _random_delivery(rng, file_id, n_records):
    lines = [",".join(ENTRY_COLUMNS), *rng.sample(MALFORMED_LINES, 5)]
    for _ in range(n_records):
        text = io.StringIO()
        null_marker = ["NA", ""][file_id % 2]
        fields = [
            null_marker if value is None else value
            for value in _random_entry(rng).values()
        ]
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL, csv.QUOTE_NONNUMERIC])
        csv.writer(text, quoting=quoting, lineterminator="").writerow(fields)
        lines.insert(rng.randint(1, len(lines)), text.getvalue())
    line_ending = ["\n", "\r\n", "\r"][file_id % 3]
    text = (
        rng.choice(["", "\ufeff"])
        + line_ending.join(lines)
        + rng.choice(["", line_ending])
    )
    return (file_id, f"desk/{file_id}.csv", text)
