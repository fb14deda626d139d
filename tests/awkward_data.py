"""Small synthetic test feeds in which nearly every row is an edge case."""

import datetime
import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
DOUBLE = pa.float64()
TIME = pa.timestamp("us", "UTC")
YEARS = [f"y{year}" for year in range(2012, 2021)]
SCHEMAS = {
    "reservations": {
        "reservation_id": TEXT,
        "client_id": TEXT,
        "destination": TEXT,
        "booking_date": TEXT,
        "travel_date": TEXT,
        "duration_nights": INT,
        "n_travelers": INT,
        "price_per_night": DOUBLE,
        "total_price": DOUBLE,
        "nationality": TEXT,
        "client_age": INT,
        "landed_at": TIME,
    },
    "reviews": {"review": TEXT, "rating": INT, "landed_at": TIME},
    "weather": {
        "weather_date": TEXT,
        "temp_max": DOUBLE,
        "temp_min": DOUBLE,
        "precipitation": DOUBLE,
        "destination": TEXT,
    },
    "weather_payloads": {
        "fetch_id": LONG,
        "destination": TEXT,
        "fetched_at": TIME,
        "payload": TEXT,
    },
    "tourism_stats": dict.fromkeys(["provinces", *YEARS], TEXT),
    "landing_files": {
        "file_id": LONG,
        "feed": TEXT,
        "file_name": TEXT,
        "landed_at": TIME,
        "csv_text": TEXT,
    },
    "destinations": {
        "destination": TEXT,
        "weight": INT,
        "base_price": INT,
        "peak_months": pa.list_(INT),
        "latitude": DOUBLE,
        "longitude": DOUBLE,
    },
    "nationalities": {"nationality": TEXT, "weight": INT},
    "sentiment_lexicon": {"word": TEXT, "polarity": DOUBLE, "intensity": DOUBLE},
}

DESTINATIONS = (
    ["Fes"] * 6
    + ["Agadir"] * 4
    + ["FES", " Fes", "Fès-Sud", 'a,"b"\r\nc\\', " ", "", None]
)
TIMES = [
    datetime.datetime(*parts, tzinfo=datetime.UTC)
    for parts in [
        (2024, 1, 31, 23, 30),
        (2024, 2, 9, 0, 0, 0, 1),
        (2025, 12, 31, 23, 59, 59, 999999),
        (2026, 1, 1),
        (2026, 7, 1),
        (2026, 8, 2, 12),
    ]
]
EDGE_CASE_DATES = [
    None,
    "",
    "2024-02-30",
    "03/02/2024",
    "2024",
    " 2024-02-03 ",
    "2024-2-3T23:00-09:00",
]
NUMERIC_STRINGS = [
    None,
    "",
    " \u00a0",
    "n/a",
    "1,5",
    "12.5",
    "12.0",
    "1e3",
    "-310",
    "0",
    "+7",
    "7",
]
NUMERIC_STRINGS += [
    "1 234",
    "1\u202f234",
    "9223372036854775807",
    "9223372036854775808",
    ".5e1",
    "5.",
]
VOCABULARY = [
    "good",
    "GOOD",
    "bad",
    "okay",
    "very",
    "slightly",
    "pretty",
    "not",
    "never",
    "no",
]
VOCABULARY += [
    "isn't",
    "isn’t",
    "n't",
    "room",
    "İyi",
    "élégant",
    "good's",
    "'good'",
    "😀",
    "4",
]
WORD_SEPARATORS = [
    " ",
    " ",
    " ",
    ", ",
    "\n",
    "\r\n",
    '"',
    "\\",
    "\t",
    "\u00a0",
    "''",
    "_",
]


def generate_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate the rows of every feed, keyed by feed name."""
    rng = random.Random(seed)
    pick = rng.choice

    def make_date() -> str | None:
        if rng.random() < 0.15:
            return pick(EDGE_CASE_DATES)
        offset = rng.randrange(40) if rng.random() < 0.7 else rng.randrange(-500, 940)
        return str(datetime.date(2024, 1, 20) + datetime.timedelta(offset))

    def pick_weighted(common: list, rare: list):
        return pick(rare if rng.random() < 0.1 else common)

    def make_reading() -> float | None:
        return pick_weighted(
            [-5.0, -0.1, 0.0, 4.9, 5.0, 21.5, None], [-0.0, 30.0, None, None, math.nan]
        )

    def make_booking() -> tuple:
        return (
            pick_weighted([f"RES{rng.randrange(300)}"], [None, "", "\uffff", "😀"]),
            pick_weighted([f"CLI{rng.randrange(60)}"], [None, ""]),
            pick(DESTINATIONS),
            make_date(),
            make_date(),
            pick_weighted([1, 2, 3, 7], [None, 0, -1, 900]),
            pick_weighted([1, 2, 3], [None, 0, 2_000_000_000]),
            pick_weighted([100.0, 99.99], [None, math.nan, math.inf]),
            pick_weighted(
                [100.0, 230.0, 0.1],
                [None, 0.0, -5.0, 1e-9, 3.0, 1e9, math.nan, math.inf],
            ),
            pick(["France", "Maroc", "maroc", "Éire", "Zeeland", "", None]),
            pick([17, 18, 75, 76, None]),
            pick(TIMES),
        )

    def amend_booking(row: tuple) -> tuple:
        index = rng.randrange(1, len(row))
        return row[:index] + make_booking()[index : index + 1] + row[index + 1 :]

    def make_review() -> str | None:
        text = "".join(
            pick(VOCABULARY) + pick(WORD_SEPARATORS) for _ in range(rng.randrange(9))
        )
        return pick_weighted(
            [text], [None, "  0123456789 ", "😀" * 10, "😀" * 11, "okay okay okay"]
        )

    def make_payload() -> str | None:
        n_days = rng.randrange(6)
        daily = {"time": [make_date() for _ in range(n_days)]}
        for name in ("temperature_2m_max", "temperature_2m_min", "precipitation_sum"):
            daily[name] = [pick([None, 3, -1.5, 2e-7, 18.25]) for _ in range(n_days)]
        if rng.random() < 0.3:
            daily[pick(list(daily))] = pick(
                [None, 4, [], ["5"], [5], [[1]], [True], [None] * n_days]
            )
        text = json.dumps({"timezone": "UTC", "daily": daily}, indent=pick([None, 1]))
        malformed = [
            None,
            "",
            "[]",
            "{}",
            '{"daily":[]}',
            text[:-1],
            text + " x",
            "null",
        ]
        return pick_weighted([text], malformed)

    bookings = [make_booking() for _ in range(400)]
    review_texts = [make_review() for _ in range(200)]
    tourism_rows = [
        (pick(["Fès", "FES -Nord", "Agadir-Taghazout", "Rabat", "Oujda", "", None]),)
        + tuple(pick(NUMERIC_STRINGS) for _ in YEARS)
        for _ in range(12)
    ]
    return {
        "reservations": bookings
        + [amend_booking(row) for row in bookings]
        + bookings[:50],
        "reviews": [
            (pick(review_texts), pick([None, *range(7)]), pick(TIMES))
            for _ in range(500)
        ],
        "weather": [
            (
                make_date(),
                make_reading(),
                make_reading(),
                make_reading(),
                pick(DESTINATIONS),
            )
            for _ in range(300)
        ],
        "weather_payloads": [
            (n, pick(DESTINATIONS[:-1]), pick(TIMES), make_payload())
            for n in range(200)
        ],
        "tourism_stats": tourism_rows + tourism_rows[:2] + [(None,) * 10],
        "landing_files": [
            (
                n,
                pick(["reviews", "weather"]),
                "f.csv",
                pick(TIMES),
                pick(["", "a,b\n", "a,b\n1,2"]),
            )
            for n in range(20)
        ],
        "destinations": [
            ("Fes", 3, 381, [2, 3], 34.0, -5.0),
            ("Agadir", 1, 400, [], 30.4, -9.6),
            ("Tanger", 0, 320, [7], 35.8, -5.8),
        ],
        "nationalities": [("France", 2), ("Maroc", 5), ("Autre", -1)],
        "sentiment_lexicon": [
            ("good", 0.7, 1.0),
            ("bad", -0.9, 1.0),
            ("okay", 0.1, 1.0),
            ("élégant", 0.5, 1.0),
            ("pretty", 0.25, 1.2),
            ("very", 0.0, 1.6),
            ("slightly", 0.0, 0.5),
        ],
    }


def write(data_dir: Path, rows_by_feed: dict[str, list[tuple]]) -> str:
    """Write every feed as a Parquet file; those missing from ``rows_by_feed`` are empty."""
    for name, schema in SCHEMAS.items():
        records = [
            dict(zip(schema, row, strict=True)) for row in rows_by_feed.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
