"""Samples of the four CSV inputs, with their published headers. All athletes are fictional."""

from podiumprep.plans.batch_job import CsvInputs

_MEDAL_TALLY_HEADER = (
    "Year,Host_country,Host_city,Country_Name,Country_Code,Gold,Silver,Bronze"
)

CSV_CONTENTS = {
    "athlete_events": (
        "ID,Name,Sex,Age,Height,Weight,Team,NOC,Games,Year,Season,City,Sport,Event,Medal,Bib.No\n"
        '1,"Ana ""A"", \n'
        'Vel ",F,20,200,80,US-1,USA,2016 Summer,2016,Summer,Port,Run,100m,Gold,007\n'
        "2,Bo\\,F,NA,NA,NA,Club,SGP,2014 Winter,2014,Winter,Vale,Ski,Slalom,NA,NA\n"
        "2,Bo\\,F,NA,NA,NA,Club II,SGP,2014 Winter,2014,Winter,Vale,Ski,Slalom,NA,NA\n"
        "3,Cy,M,25,180,70,US-1,USA,1900 Summer,1900,Summer,Port,Run,100m,NA,9\n"
    ),
    "noc_regions": "NOC,region,notes\rTUV,NA,Tuvalu\rUSA,USA,",
    "summer_medals": f"{_MEDAL_TALLY_HEADER}\n2016,Hostland,Port,United States,,3,2,1\n",
    "winter_medals": (
        f"\N{BYTE ORDER MARK}{_MEDAL_TALLY_HEADER}\r\n2014,Hostland,Vale,Singapore,SGP,0,1,0\r\n"
    ),
}

EXPECTED_FEATURES = [
    (
        1,
        'Ana "A", \nVel ',
        20.0,
        200.0,
        80.0,
        "USA",
        "USA",
        "2016 Summer",
        2016,
        "Summer",
        "Port",
    )
    + ("Run", "100m", "Gold", "007", 1, 0, "USA", 3, 2, 1, 6, 20.0),
    (
        2,
        "Bo\\",
        22.0,
        200.0,
        80.0,
        "Singapore",
        "SGP",
        "2014 Winter",
        2014,
        "Winter",
        "Vale",
    )
    + ("Ski", "Slalom", "None", None, 1, 0, "Singapore", 0, 1, 0, 1, 20.0),
]


def write_inputs(input_dir):
    input_dir.mkdir()
    for name, text in CSV_CONTENTS.items():
        (input_dir / f"{name}.csv").write_bytes(text.encode())
    return CsvInputs(**{name: str(input_dir / f"{name}.csv") for name in CSV_CONTENTS})
