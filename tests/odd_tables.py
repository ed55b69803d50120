"""Small input tables covering edge cases.

All names, addresses, phone numbers, emails and malformed CSV lines are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta

from slot_planner.sources.tables import ROSTER_COLUMNS

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " padded ",
    "N/A",
    "null",
    'The "Quoted", Ltd',
    '"',
    '""',
    "#hash",
    "back\\slash\\",
    'slash\\"quote',
    "two\nlines",
    "carriage\rreturn",
    "both\r\nends\r\n",
    "tab\t",
    "\x00nul\x00",
    "\ufeffbyte order mark",
    "Kél",
    "Ke\u0301l",
    "\uff5e wide",
    "\U0001f600 beyond the basic plane",
    "a/b=c%20",
    "x" * 3000,
]
LARGE_CITIES = ["Hot Town", "Mill Town", "hot town", " Hot  Town"]
SMALL_CITIES = [f"Village {number:02d}" for number in range(60)]
HEADER = ",".join(ROSTER_COLUMNS)
EARLIEST_DAYS = [
    *(
        None,
        "",
        "asap",
        "2021-09-01",
        "25/08/21",
        " 25/08/2021",
        "25/08/2021\n",
        "٢٥/08/2021",
    ),
    *("31/02/2021", "29/02/2100", "0/1/2021", "1/13/2021", "01/01/0999", "001/01/2021"),
    *(
        "25/08/2021",
        "5/9/2021",
        "29/2/2024",
        "10/10/1582",
        "1/1/1000",
        "30/12/9999",
        "7/11/2021",
    ),
]
WANTED_DAYS = [
    1,
    1,
    1,
    1,
    2,
    2,
    3,
    4,
    None,
    0,
    -3,
    2**31 - 1,
    -(2**31),
    2_914_033,
    2_914_034,
    -373_148,
    -373_149,
]


def make_edge_case_tables():
    rng = random.Random(7)
    employees = _make_employees(rng)
    requests = _make_requests(rng)
    return {
        "employees": employees,
        "roster_lines": _make_roster_lines(employees),
        "roster_changes": _with_duplicates(rng, _make_changes(rng)),
        "slot_requests": _with_duplicates(rng, requests),
        "visits": _with_duplicates(rng, _make_visits(rng, requests)),
        "clinics": _make_clinics(),
        "drive_scenarios": _make_scenarios(),
    }


def _random_city(rng):
    return rng.choice(
        rng.choice(
            [
                LARGE_CITIES[:1],
                LARGE_CITIES[:2],
                LARGE_CITIES + EDGE_CASE_TEXTS,
                SMALL_CITIES,
            ]
        )
    )


def _random_email(rng, people=900):
    email = f"p{rng.randrange(people)}@mail.example"
    return rng.choice(
        [email] * 6 + [email.upper(), f" {email} ", "busy@mail.example", None, "", "  "]
    )


def _random_phone(rng):
    number = f"{rng.randrange(1500):04d}"
    edge_cases = [
        None,
        "none",
        "000-000-0000",
        f"1-010-555-{number}",
        f"555-{number}",
        "9" * 30,
    ]
    return rng.choice(
        [
            f"010-555-{number}",
            f"010.555.{number}",
            f"(010) 555{number}",
            rng.choice(edge_cases),
        ]
    )


def _random_timestamp(rng):
    """Return a timestamp, usually just before the drive or near a DST transition. Ties are common."""
    base = rng.choice(
        [
            datetime(2021, 8, 22),
            datetime(2021, 8, 24),
            datetime(2021, 11, 6),
            datetime(2022, 3, 12),
        ]
    )
    return base + timedelta(
        hours=rng.randrange(60), microseconds=rng.choice([0, 0, 1, 999_999])
    )


def _random_record(rng, people=900):
    record = {
        name: rng.choice([f"{name}{rng.randrange(5)}", rng.choice(EDGE_CASE_TEXTS)])
        for name in ROSTER_COLUMNS
    }
    return record | {
        "city": _random_city(rng),
        "email": _random_email(rng, people),
        "phone1": _random_phone(rng),
        "phone2": _random_phone(rng),
    }


def _with_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _make_employees(rng):
    rows = [_random_record(rng) for _ in range(900)] + [
        dict.fromkeys(ROSTER_COLUMNS)
    ] * 150
    rows[0] |= {"city": "Hot Town", "state": "XA"}
    return _with_duplicates(rng, rows)


def _make_roster_lines(employees):
    def to_csv_line(record, quote_all):
        values = [
            " ".join((record[name] or "").splitlines()) for name in ROSTER_COLUMNS
        ]
        needs_quotes = [quote_all or "," in value or '"' in value for value in values]
        return ",".join(
            '"' + v.replace('"', '""') + '"' if quoted else v
            for v, quoted in zip(values, needs_quotes)
        )

    malformed_lines = [
        *(
            "",
            "   ",
            HEADER,
            "#comment",
            "a,b",
            "a,b,c,d,Short Town",
            ",,,,,,,,,,,",
            '"",b,c,d," ",f,g,h,i,j,k,l',
        ),
        *(
            "a,b,c,d,Long Town,f,g,h,i,j,k,l,m,n",
            'a,b,"cut, inside',
            'a,b,c,d,"Cut ""Town ',
            '"',
            'a,"ends in quote""',
        ),
    ]
    quoted_header = ",".join(f'"{name}"' for name in ROSTER_COLUMNS)
    files = {
        "plain.csv": [
            HEADER,
            *(to_csv_line(record, False) for record in employees[:60]),
            *malformed_lines,
        ],
        "all quoted+100%.csv": [
            quoted_header,
            *(to_csv_line(record, True) for record in employees[60:120]),
        ],
        "header_only.csv": [HEADER],
        "_wrong: header [é].gz": ["name,town", to_csv_line(employees[0], False)],
    }
    return [
        (name, line_number, text)
        for name, lines in files.items()
        for line_number, text in enumerate(lines, 1)
    ]


def _make_changes(rng):
    return [
        _random_record(rng, people=4000)
        | {
            "change_id": change_id,
            "changed_at": _random_timestamp(rng),
            "change_type": rng.choice(
                ["hire"] * 8 + ["update", "update", "leave", "leave", "HIRE", None]
            ),
            "received_at": _random_timestamp(rng),
        }
        for change_id in range(-5, 1400)
    ]


def _make_requests(rng):
    return [
        {
            "request_id": request_id,
            "requested_at": _random_timestamp(rng),
            "email": _random_email(rng),
            "city": _random_city(rng),
            "earliest_day": rng.choice(EARLIEST_DAYS),
            "wanted_days": (
                rng.choices(WANTED_DAYS, k=rng.randrange(5))
                if request_id % 20
                else None
            ),
            "received_at": _random_timestamp(rng),
        }
        for request_id in range(1, 1600)
    ]


def _make_visits(rng, requests):
    microsecond = timedelta(microseconds=1)
    week = timedelta(hours=168)
    visits = []
    for visit_id in range(900):
        request = rng.choice([requests[0], rng.choice(requests), rng.choice(requests)])
        booked_at = request["requested_at"] + rng.choice(
            [-microsecond, 0 * microsecond, week / 3, week, week + microsecond]
        )
        given_at = booked_at + timedelta(
            days=rng.choice([-9, 0, 1, 2, 25]), microseconds=rng.randrange(10**6)
        )
        visits.append(
            {
                "visit_id": visit_id,
                "request_id": rng.choice([request["request_id"]] * 4 + [None, -1]),
                "email": _random_email(rng),
                "city": _random_city(rng),
                "dose_no": rng.choice([1, 1, 1, 2, 3, None]),
                "channel": rng.choice(["web", "phone", "", None]),
                "reminders": rng.choice([0, 1, 2, -4, 2**31 - 1, None]),
                "booked_at": booked_at,
                "booked_day": rng.choice(
                    [given_at.date()] * 4
                    + [date(2021, 8, 26)] * 4
                    + [date(9999, 12, 31), None]
                ),
                "outcome": rng.choice(
                    ["given", "given", "no_show", "cancelled", "Cancelled", None]
                ),
                "given_at": rng.choice([given_at, given_at, None]),
                "received_at": _random_timestamp(rng),
            }
        )
    return visits


def _make_clinics():
    closed_days = [
        date(2021, 8, 28),
        date(2021, 8, 26),
        None,
        date(2021, 8, 27),
        date(2021, 8, 26),
        date(2020, 1, 1),
    ]
    chained_clinics = [
        (city, None, None, None, target)
        for city, target in zip(SMALL_CITIES[:45], SMALL_CITIES[1:])
    ]
    return [
        (
            "Hot Town",
            70,
            date(2021, 8, 1),
            [*closed_days, date(2021, 9, 2), date(9999, 12, 31)],
            None,
        ),
        ("Mill Town", 1, date(2021, 8, 27), closed_days, "Hot Town"),
        ("hot town", 0, None, [], None),
        (" Hot  Town", -3, date(2021, 10, 1), [None], "hot town"),
        ("", 2**31 - 1, date(2021, 9, 30), [date(2021, 9, 30)], "Nowhere"),
        (" ", 5, None, None, " "),
        ("N/A", None, None, None, "null"),
        ("null", None, None, None, "N/A"),
        ("#hash", None, None, None, "null"),
        (SMALL_CITIES[45], 7, None, None, None),
        *chained_clinics,
    ]


def _make_scenarios():
    return [
        (1, "serial", "25/08/2021", 100, None),
        (2, "parallel", "5/9/2021", 1, 3),
        (3, "serial", "20/12/9999", 70, 1),
        (4, "serial", "1/1/1000", 1, 2**31 - 1),
        (5, "parallel", "25/08/2021", 2**31 - 1, 2**31 - 1),
        (6, "Serial", "25/08/2021", 100, 1),
        (7, "serial", "31/02/2021", 100, 1),
        (8, "serial", "25/08/2021", 0, 1),
        (9, "serial", "25/08/2021", 100, 0),
        (10, None, None, None, -1),
    ]
