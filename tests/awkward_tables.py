"""A small synthetic test warehouse in which nearly every row is an edge case."""

from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arrivalcast.sources.warehouse import SCHEMAS

SITES = [
    (7, "North"),
    (3, "North East"),
    (9, "North Annex"),
    (12, "St. Ode"),
    (20, 'Lake, "Old"|Mere'),
    (25, "North"),
]
FEEDS = [
    ("ed", "emergency"),
    ("ed_kiosk", "emergency"),
    ("ward", "direct"),
    ("silent", "direct"),
]

# Synthetic, deliberately malformed timestamps and locations.
EDGE_CASE_TIMES = [
    *(
        None,
        "",
        " 03/01/2018 10:00:00",
        "03/01/2018",
        "3/1/2018 10:00:00",
        "3/01/2018 23:15:00",
        "03/01/20189 05",
    ),
    *(
        "02/29/2018 10:00:00",
        "13/45/2018 09:00:00",
        "03/01/2018 24:00:00",
        "03/01/2018 7:05:00",
        "03/01/2018 -1:00",
    ),
    *("2018-03-01 10:00:00", "０３/０１/２０１８ １０:00:00"),
    *("03/01/2018 １０:00:00", "03/01/2018😀06:00:00 😀"),
    *(
        "12/31/2016 23:59:59",
        "01/01/2017 00:00:00",
        "03/04/2018 23:59:59",
        "03/05/2018 00:00:00",
    ),
    *("01/01/1900 00:00:00", "03/12/2017 02:30:00", "03/01/2018 14:00:00\nlocal"),
    *("003/01/2018 10:00:00", "03/01/18 10:00:00"),
    *(
        "43101.5",
        "0",
        "99999.99999999",
        "42806.104166667",
        "43101.00015625",
        "43101.",
        "123456",
        "43101\n",
        ".5",
    ),
]
EDGE_CASE_LOCATIONS = [
    *(
        None,
        "",
        " ",
        "north",
        "North",
        "North Annex",
        "by North, North East",
        "North\N{NO-BREAK SPACE}East",
    ),
    *(
        "St. Ode",
        "Stx Ode",
        "St\n Ode",
        "St Ode",
        "Mere",
        'Lake, "Old" wing',
        "x" * 20_000 + "North",
        "Elsewhere",
    ),
]
EDGE_CASE_HOSPITALS = [
    "",
    "NA",
    "north",
    "North ",
    ' Lake, "Old"\\',
    "two\r\nlines",
    "#Hôpital 😀",
]

_STANDARD_HEADER = "Encounter_ID|Patient_Registration_Time|LOC_NAME"
_EDGE_CASE_HEADER = "LOC_NAME|loc_name|a.`b`||source_file|Desk_Note|_metadata|Date"
_EDGE_CASE_LINES = [
    *(
        "",
        "   ",
        "||",
        _STANDARD_HEADER,
        "TRAILER 12",
        "#1|03/01/2018 01:00:00|North",
        "NA|NA|NA",
        '"NA"|""|" "',
    ),
    *(
        '2| "03/01/2018 02:00:00" | "North | ""B"" side" ',
        "3|03/01/2018 03:00:00|North|more|and more|||",
    ),
    *(
        "4|03/01/2018 04:00:00|North\\|x",
        "5 | 01/02/2018 | St. Ode",
        "6|03/04/2018|Mere",
        "7|03/02/2018 05:00:00|Mere",
    ),
    *(
        '8|03/01/2018 06:00:00|"' + 'North|""' * 5_000 + '"',
        "9|03/01/2018 06:00:00|北 North 😀",
        '""""|"a"""|"""b"',
    ),
    "10|03/01/2018 07:00:00|North" + "|x" * 21_000,
]


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all warehouse tables as Parquet, leaving unspecified ones empty. Requires an active Spark session."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = np.random.default_rng(7)
    return {
        "sites": SITES,
        "feeds": FEEDS,
        **_inbound(rng),
        "registrations": _make_registrations(rng),
        "arrivals": _make_arrivals(rng),
        **_make_forecast_tables(rng),
    }


def _sample_visit_time(rng: np.random.Generator) -> datetime:
    return datetime(2018, 2, 10) + timedelta(minutes=int(rng.integers(23 * 24 * 60)))


def _inbound(rng: np.random.Generator) -> dict[str, list[tuple]]:
    def make_visit_lines(count: int, template: str) -> list[str]:
        # Exclude arrivals between 11:00 and 12:00 so that this hour is missing from the observed report.
        times = (
            time
            for time in (_sample_visit_time(rng) for _ in range(count))
            if time.hour != 11
        )
        return [template.format(f"{time:%m/%d/%Y %H:%M:%S}") for time in times]

    files = [
        ("ed_2016_12_30.dat", _STANDARD_HEADER, datetime(2016, 12, 30), []),
        (
            "ed_2017_01_05.dat",
            _STANDARD_HEADER,
            datetime(2017, 1, 4, 23, 59, 59),
            ["  "],
        ),
        (
            "ed_2018_03_02.dat",
            _STANDARD_HEADER,
            datetime(2018, 3, 2, 5),
            _EDGE_CASE_LINES + make_visit_lines(150, "1|{}|North"),
        ),
        (
            "ed_2018_03_03.dat",
            _STANDARD_HEADER,
            datetime(2018, 3, 4),
            make_visit_lines(5, "1|{}|North"),
        ),
        (
            "ward_2018_3_4.dat",
            " loc_name |PATIENT_REGISTRATION_TIME",
            datetime(2018, 3, 4),
            make_visit_lines(90, "Mere|{}"),
        ),
        (
            "ward_2018_03_05.dat",
            None,
            datetime(2018, 3, 5, 23, 59, 59),
            make_visit_lines(3, "1|{}|North"),
        ),
        (
            "ed_kiosk_2018_03_06.dat",
            _STANDARD_HEADER,
            datetime(2018, 3, 6),
            make_visit_lines(4, "1|{}|North East"),
        ),
        (
            "_a b+c%41[1]=é:_2018_03_01.dat",
            _STANDARD_HEADER,
            datetime(2018, 3, 1),
            make_visit_lines(2, "1|{}|North"),
        ),
        (
            "ward7_2018_02_20.dat",
            _EDGE_CASE_HEADER,
            datetime(2018, 3, 1),
            ["1|2|3|4|5|é😀"],
        ),
        ("blank_2018_02_30.dat", "", datetime(2018, 3, 1), ["1|2", "3"]),
        (
            "held/ed_2018_03_03.dat",
            _STANDARD_HEADER,
            datetime(2018, 3, 3),
            make_visit_lines(2, "1|{}|North"),
        ),
        ("ed_2018_03_03.DAT", "Other", datetime(2018, 3, 3), ["1"]),
    ]
    lines = [
        (file_id, text) for file_id, file in enumerate(files) for text in file[-1]
    ] + [(99, "no|such|file")]
    return {
        "inbound_files": [(file_id, *file[:-1]) for file_id, file in enumerate(files)],
        "inbound_lines": [(3 * index - 50, *line) for index, line in enumerate(lines)],
    }


def _make_registrations(rng: np.random.Generator) -> list[tuple]:
    def random_choice(values: list):
        return values[rng.integers(len(values))]

    files = [
        "ed_2018_03_01.dat",
        "ed_kiosk_2018_3_2.dat",
        "ed_x_2018_03_01.dat",
        "ward",
        "in_1_2_3/ed_2018_03_01.dat",
    ]
    received_times = [
        *(
            datetime(2018, 2, 19, 23, 59, 59),
            datetime(2018, 2, 20),
            datetime(2018, 2, 28, 23, 59, 59),
        ),
        *(
            datetime(2017, 3, 12, 2, 30),
            datetime(2018, 3, 1),
            datetime(2018, 3, 5, 6),
            datetime(2018, 4, 1),
        ),
    ]
    visits = [
        *((time, "North") for time in EDGE_CASE_TIMES),
        *(("02/12/2018 06:30:00", location) for location in EDGE_CASE_LOCATIONS),
        *(
            (
                f"{_sample_visit_time(rng):%m/%d/%Y %H:%M:%S}",
                random_choice(["North", "Mere"]),
            )
            for _ in range(300)
        ),
        (None, None),
    ]
    return [
        (
            random_choice([None, 1, 2, 3]),
            random_choice([None, 1, 2]),
            *visit,
            random_choice([None, "a", "A"]),
            None,
            random_choice(files),
            random_choice(received_times),
        )
        for visit in visits
        for _ in range(rng.integers(1, 5))
    ]


def _make_arrivals(rng: np.random.Generator) -> list[tuple]:
    def sample_arrivals(
        hospital: str, start: date, days: int, count: int, hours: range = range(1, 25)
    ) -> list[tuple]:
        offsets = rng.integers(days, size=count)
        return [
            (
                hospital,
                start + timedelta(int(offset)),
                int(rng.choice(hours)),
                "emergency",
            )
            for offset in offsets
        ]

    return [
        *sample_arrivals("Aldermarsk Central", date(2017, 11, 1), 124, 2_500),
        *(
            row
            for hospital in EDGE_CASE_HOSPITALS
            for row in sample_arrivals(hospital, date(2018, 2, 10), 20, 80)
        ),
        *sample_arrivals("Days only", date(2017, 12, 20), 30, 400, range(8, 19)),
        *sample_arrivals("Ahead of today", date(2018, 2, 20), 25, 300),
        *sample_arrivals("Leap year", date(2016, 12, 25), 10, 12),
        *(
            ("Constant", date(2018, 2, 1) + timedelta(offset), hour, None)
            for offset in range(10)
            for hour in range(1, 25)
        ),
        *(
            ("Days only", day, hour, None)
            for day in (date(2017, 12, 1), date(2018, 2, 1))
            for hour in (None, 0, 25)
        ),
        *(
            ("Diagonal", date(2018, 2, hour), hour, None)
            for hour in range(1, 13)
            for _ in range(1 + hour % 2)
        ),
        ("One cell", date(2018, 3, 1), 5, "direct"),
        ("No hours", date(2018, 3, 1), 100, "direct"),
        ("No dates", None, 5, "direct"),
        (None, date(2018, 6, 1), 5, "direct"),
    ]


def _make_forecast_tables(rng: np.random.Generator) -> dict[str, list[tuple]]:
    start = date(2018, 2, 1)
    runs, hours = [], [(999, 0, 1, 1.0, 1.0, 0.5)]
    for hospital in ["Aldermarsk Central", "Never seen", *EDGE_CASE_HOSPITALS]:
        for run_date in (
            date(2017, 12, 30),
            date(2018, 2, 24),
            date(2018, 2, 25),
            date(2018, 2, 26),
            date(2018, 3, 4),
        ):
            runs.append((len(runs), run_date, hospital, start, run_date - timedelta(1)))
            first_offset = (run_date - start).days * 24 + int(rng.integers(-40, 30))
            for hour_offset in range(
                first_offset, first_offset + int(rng.choice([0, 3, 50, 110]))
            ):
                # Multiples of 1/8 give exact ties in rounding and ranking.
                values = (
                    rng.integers(-8, 24) / 8,
                    rng.choice([0.01, 0.5]),
                    rng.choice([0, 0.3, 0.9, 1]),
                )
                hours.append(
                    (
                        runs[-1][0],
                        hour_offset // 24,
                        hour_offset % 24 + 1,
                        *map(float, values),
                    )
                )
    return {"forecast_runs": runs, "forecast_hours": hours}
