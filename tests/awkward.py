"""Synthetic tables deliberately filled with edge cases and corrupt values.

Timestamps fall on and next to every threshold, tie with each other, cross midnight and land in the
daylight saving gap. Keys are skewed: one card and one tap id each cover about a third of the rows.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta

from fareflow.schemas import BUS, FEEDS

START = datetime(2026, 3, 7, 21, 30)
DAY_OFFSETS = [-11, -10, 0, 0, 0, 1, 2, 7, 8, 16, 24, 25, 27, 28]
TAP_GAP_SECONDS = [
    0,
    0,
    0.5,
    20,
    59.999999,
    60,
    60.000001,
    300,
    900,
    2700,
    2700.5,
    3600,
    10800,
    10800.5,
]
UPLOAD_LAG_SECONDS = [-3600.5, -0.5, 0, 1.5, 90, 3600, 34200, 86400 * 3]

CARDS = ["9000"] * 6 + ["007", "7", "7 ", "", "a", "A", "9" * 101, *"bcdefg", None]
CARD_TYPES = ["Pass", "Pass ", "PASS", "Tésk", 'a,"b"', "NA", ""]
CARD_TYPES += ["🚌" * 50, "x" * 51, "UNKNOWN", None]
VEHICLES = ["AB 1", "ab1_b", "ABCD-0001", "4512wk", "WK4512"]
VEHICLES += ["\tspare\xa0", "  ", "42", "AB１", None]
SHELTERS = ["Quay", "Hill", "Park", "Yard", "Öst"]
SHELTERS += ["Ab", "quay ", "Hlil", "Ost", "", "UNKNOWN", None]
STATUSES = ["S"] * 20 + ["F", "P", "s", "S ", "S" * 11, None]
FARES = [3500, 3500, 1800, 0, -900, None]
BALANCES = [0, 1800, 3500, 5300, 2**31 - 1, 2**31, -(2**31) - 1, None]
POSITIONS = {
    "Quay": (-24.6, -121.4),
    "Hill": (-24.604, -121.4),
    "Park": (10.0, 179.9999),
    "Yard": (89.9995, 0.0),
    "Öst": (0.0, 0.0001),
}
EDGE_CASE_POSITIONS = [
    (0.0, 0.0),
    (None, 5.0),
    (float("nan"), 1.0),
    (-121.4, -24.6),
    (10.0, -179.9995),
    (89.9995, 180.0),
]

BAD_TEXT = ["", "NA", "n/a", "None", "nan", " NA", "na", None]
BAD_TIMES = [
    *[
        "2026-04-31 08:15:00",
        "2026-03-08 24:00:00",
        "2026-03-08 23:59:60",
        "0000-01-01 00:00:00",
    ],
    *[
        "2026-03-08",
        "2026-3-8 02:30:00",
        "2026-03-08 02:30:00Z",
        "2026-03-08 02:30:00\n",
    ],
    *["2026-03-08T02:30:00.1234567", "2026-03-08T02:30:00.1", "2026-03-08 02:30:00."],
]
BAD_NUMBERS = [
    *[
        "3,200",
        "1800.5",
        "3200.0",
        "-0",
        "0012",
        "+5",
        " 5",
        "5.",
        ".5",
        "1e3",
        "５",
        "-",
        "inf",
    ],
    *["9223372036854775808", "5\n"],
]
BOOLEAN_STRINGS = [
    "True",
    "FALSE",
    "false",
    "0",
    "-0.00",
    "1",
    "2",
    "F",
    "T",
    " false",
    "0.5",
    "no",
]


def _generate_taps(
    rng: random.Random, num_sessions: int, id_prefix: str
) -> dict[str, list[dict]]:
    taps = {feed.name: [] for feed in FEEDS}
    for _ in range(num_sessions):
        card = rng.choice(CARDS)
        vehicle = rng.choice(VEHICLES)
        time = START + timedelta(
            rng.choice(DAY_OFFSETS), hours=rng.choice([0, 4.5, 7.5, 12])
        )
        feed, is_entry = rng.choice(list(taps)), True
        for _ in range(rng.randint(1, 9)):
            time += timedelta(seconds=rng.choice(TAP_GAP_SECONDS))
            shelter = rng.choice(SHELTERS[:5] * 3 + SHELTERS)
            lat, lon = POSITIONS.get(shelter) or rng.choice(EDGE_CASE_POSITIONS)
            tap_id = f"{id_prefix}{rng.randrange(12 * num_sessions)}"
            taps[feed].append(
                {
                    "uuid": rng.choice([tap_id] * 20 + [tap_id.upper(), "u1", None]),
                    "waktu_transaksi": rng.choice(
                        [time] * 30 + [datetime(2000, 1, 1), None]
                    ),
                    "armada_id_var": rng.choice(["OP-1", "OP-2", "op-1", None]),
                    "no_body_var": rng.choice([vehicle] * 4 + [rng.choice(VEHICLES)]),
                    "shelter_name_var": shelter,
                    "terminal_name_var": rng.choice(["GATE 1", "GATE 2", None]),
                    "card_number_var": card,
                    "card_type_var": rng.choice(CARD_TYPES),
                    "balance_before_int": rng.choice(BALANCES),
                    "fare_int": rng.choice(FARES),
                    "balance_after_int": rng.choice(BALANCES),
                    "transcode_txt": rng.choice(
                        ["T10", ' a,"b"\\\nc\\', "é" * 51, None]
                    ),
                    "gate_in_boo": rng.choice([is_entry] * 8 + [not is_entry, None]),
                    "p_latitude_flo": lat
                    and lat - rng.choice([0, 0.0002, 0.0004, 0.0012]),
                    "p_longitude_flo": lon - rng.choice([0, 0, 0.0002]) if lon else lon,
                    "status_var": rng.choice(STATUSES),
                    "free_service_boo": rng.choice([True, False, None]),
                    "insert_on_dtm": rng.choice(
                        [time + timedelta(seconds=lag) for lag in UPLOAD_LAG_SECONDS]
                        + [None]
                    ),
                }
            )
            is_entry = not is_entry
            feed = rng.choice(list(taps)) if is_entry else feed
    for records in taps.values():
        records += [
            row | {"uuid": "0-0"} for row in rng.sample(records, len(records) // 2)
        ]
        for row, line_no in zip(
            records, rng.sample(range(5 * len(records)), len(records))
        ):
            row["line_no"] = line_no
    return taps


def _generate_tap_burst(template: dict) -> list[dict]:
    """Generate 80 entry taps with the same card and timestamp."""
    overrides = {
        "waktu_transaksi": START + timedelta(7),
        "shelter_name_var": "Quay",
        "status_var": "S",
    }
    overrides |= {"card_number_var": "9000", "gate_in_boo": True}
    return [
        template | overrides | {"line_no": -n, "uuid": f"stuck{n}"}
        for n in range(1, 81)
    ]


def _to_raw_record(rng: random.Random, row: dict) -> dict:
    raw_record = {
        name: None if value is None else str(value) for name, value in row.items()
    }
    bad_values = {
        rng.choice([name for name in row if name != "line_no"]): BAD_TEXT,
        rng.choice(["waktu_transaksi", "insert_on_dtm"]): BAD_TIMES,
        rng.choice(["fare_int", "balance_after_int", "p_latitude_flo"]): BAD_NUMBERS,
        rng.choice(["gate_in_boo", "free_service_boo"]): BOOLEAN_STRINGS,
    }
    raw_record |= {
        name: rng.choice(values)
        for name, values in bad_values.items()
        if rng.random() < 0.25
    }
    return raw_record | {"line_no": row["line_no"]}


def _generate_malformed_lines(
    rng: random.Random, raw_records: list[dict]
) -> list[tuple]:
    lines = [",".join(BUS.fields.names), "", None, " ", "," * 15, '""' + "," * 15]
    for row in raw_records:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting).writerow(
            [row[name] for name in BUS.fields.names]
        )
        line = buffer.getvalue().removesuffix("\r\n")
        offset = rng.randrange(len(line))
        malformed = [
            line[:offset],
            line + line,
            line + ",",
            f'{line[:offset]}"{line[offset:]}',
        ]
        lines.append(rng.choice([line] * 6 + malformed))
    long_field = '"' + 'a,""' * 50_000 + '"'
    return list(
        enumerate([*lines, lines[0], lines[-1], "," * 9 + long_field + "," * 6])
    )


def _generate_assignments(rng: random.Random) -> list[tuple]:
    days = [START.date() + timedelta(offset) for offset in range(-12, 30)]
    date_strings = [f"{day.month}/{day.day}/{day.year}" for day in days]
    date_strings += [f"{day:%m/%d/%Y}" for day in days]
    date_strings += [
        "2/30/2026",
        "23/3/2026",
        "3/8/26",
        " 3/8/2026",
        "2026-03-08",
        "pending",
        None,
    ]
    vehicles = ["AB1_A", "AB-001", "abc 0001", "wk 4512-", "SPARE", " ", "ZZ9", None]
    routes = ["1", "1", "2", "10", "B21", "b21", "N0", "GONE", None]
    return [
        tuple(map(rng.choice, (date_strings, vehicles, routes))) for _ in range(350)
    ]


def _generate_report_log(rng: random.Random) -> list[tuple]:
    days = [
        date(2026, 2, 24),
        date(2026, 2, 25),
        date(2026, 3, 1),
        date(2026, 3, 8),
        None,
    ]
    key_choices = days, ["1", "2", None], ["One", None], [True, False, None]
    value_choices = (
        [5, 5, 2**31 - 1, -(2**31), None],
        [100, 100, -7, None],
        [START, None],
    )
    ids = rng.sample(range(300_000), 400)
    return [(row_id, *map(rng.choice, key_choices + value_choices)) for row_id in ids]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate records for every input table, keyed by table name."""
    rng = random.Random(seed)
    staged = _generate_taps(rng, 320, "u")
    delivered = _generate_taps(rng, 80, "d")
    staged["halte"] += _generate_tap_burst(staged["halte"][0])
    tables = {feed.table: staged[feed.name] for feed in FEEDS}
    for feed in FEEDS:
        clock_reset_time = datetime(2000, 1, 1)
        late_taps = [
            row
            for row in delivered[feed.name]
            if row["waktu_transaksi"] != clock_reset_time
        ]
        tables[feed.delivery] = [_to_raw_record(rng, row) for row in late_taps]
    return tables | {
        "bus_csv_lines": _generate_malformed_lines(rng, tables[BUS.delivery]),
        "realisasi_bus": _generate_assignments(rng),
        "route_report_log": _generate_report_log(rng),
        "routes": [
            *[
                ("1", "One"),
                ("1", "One"),
                ("2", "One"),
                ("2", ' Two, "via" '),
                ("10", "é" * 256),
            ],
            *[("B21", "Feeder"), ("N0", None), (None, "Depot")],
        ],
        "shelter_corridor": [
            *[
                ("Quay", 1, "West"),
                ("Quay", 1, "West"),
                ("Quay", 2, None),
                ("Hill", 1, "East"),
            ],
            *[
                ("Park", 2, None),
                ("Yard", 3, "Far"),
                ("Öst", None, "Lost"),
                ("Ab", 4, "Short"),
            ],
            *[("Hall", 5, "Unused"), (None, 3, "Deep")],
        ],
    }
