"""Small input tables covering edge cases. All data is synthetic, including the emails and model replies.

The data is skewed, with half of the rows in one account. Values have low cardinality, so duplicates, ties and
overlaps between tables are frequent. IDs require 64-bit precision, and emails arrive out of ID order.
"""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from math import inf, nan
from random import Random

from ledgerspark.defaults import BANK_SENDER

FIRST_ID = 2**60
ACCOUNTS = [2**53 + 1] * 4 + [2**53 + 2, 7, 8, -9]
RECENT_DAYS = [date(2025, month, day) for month in (7, 8, 9) for day in (1, 14, 15)]
AMOUNTS = [
    "-120.40",
    "-12.50",
    "-12.50",
    "-0.01",
    "-0.02",
    "-45.00",
    "0.00",
    "30.25",
    "-9876543.21",
]
MERCHANT_NAMES = [
    "PIZZA PLACE",
    "PIZZA PLACE",
    "Pizza Place",
    " PIZZA PLACE ",
    "CORNER MARKET",
    "LIBRARY",
    "",
    None,
    'a,"b"\n',
]
RAW_MERCHANT_NAMES = [
    "Pizza Place #1234 ON",
    "corner market 77",
    "Library",
    "Straße Café QX12345",
    "12345",
    "",
    '#1, "Best"\t',
]
CATEGORIES = (
    ["Food"] * 3
    + ["Other"] * 2
    + ["Grocery", "Shopping", "Utility", "food", "Gifts, misc", "Épargne"]
)
SOURCE_TAGS = ["historical", "historical", "new", "NEW", "", None]
MONTH_KEYS = ["2025-07", "2025-08", "2025-09"]


def odd_rows() -> dict[str, list[tuple]]:
    rng = Random(11)
    ledger = _make_transactions(rng, 700, history_share=0.6)
    return {
        "ledger_entries": [
            *ledger,
            (1, 99, date(2025, 6, 1), "ONLY ROW", Decimal(-5), "Food", None),
        ],
        "alert_master": _make_transactions(rng, 90, history_share=0),
        "statement_lines": _make_statement_lines(rng),
        "alert_messages": _make_messages(rng),
        "anomaly_reviews": _make_reviews(rng, [row[0] for row in ledger[::4]]),
        "month_files": _make_month_files(rng),
        "doc_vectors": _documents(rng),
        "search_requests": _make_requests(rng),
        "summary_replies": _make_replies(rng),
        "category_rules": [
            (9, "PIZZA", "trip"),
            (-1, "CORNER MARKET", "Grocery"),
            (2, "PIZZA", "Food"),
            (3, "SS", "Shopping"),
            (4, "MARKET", "Food"),
            (5, "library", "Bills"),
        ],
        "event_calendar": [
            ("fair", date(2024, 9, 28), -2, 5),
            ("fair", date(2024, 9, 28), -2, 5),
            ("Advent", date(2024, 10, 1), 0, 70),
            ("sale", date(2023, 4, 10), -3, 3),
            ("backwards", date(2023, 6, 1), 2, -2),
            ("june", date(2025, 6, 1), 0, 0),
            ("coming", date(2025, 11, 1), 0, 0),
        ],
    }


def _make_transactions(rng: Random, n_rows: int, history_share: float) -> list[tuple]:
    rows = []
    for i in range(n_rows):
        day = rng.choice(RECENT_DAYS)
        if rng.random() < history_share:
            day = rng.choice([None] + [day - timedelta(days=rng.randrange(1000))] * 20)
        fields = (
            rng.choice(MERCHANT_NAMES),
            Decimal(rng.choice(AMOUNTS)),
            rng.choice(CATEGORIES),
        )
        rows.append(
            (
                FIRST_ID + 3 * i,
                rng.choice(ACCOUNTS),
                day,
                *fields,
                rng.choice(SOURCE_TAGS),
            )
        )
    return rng.sample(rows, n_rows)


def _make_statement_lines(rng: Random) -> list[tuple]:
    def make_line() -> str:
        day = rng.choice(RECENT_DAYS).isoformat()
        debit = rng.choice(
            [
                "12.50",
                "12.5",
                " 45 ",
                "-.5",
                "+3.",
                "0.005",
                "1,200.00",
                "$5.00",
                "1e3",
                " ",
                "",
            ]
        )
        fields = [
            rng.choice([day, day, f"{day} 00:00", ""]),
            rng.choice(RAW_MERCHANT_NAMES),
            debit,
        ]
        fields += [rng.choice(["", "", "30.25"]), "0000****0000"]
        is_quoted = [
            rng.random() < 0.2 or "," in field or '"' in field for field in fields
        ]
        return ",".join(
            '"' + f.replace('"', '""') + '"' if quote else f
            for f, quote in zip(fields, is_quoted)
        )

    header = "Date,Merchant,Debit,Credit,Card"
    files = [
        (
            ACCOUNTS[0],
            "large.csv",
            True,
            [header, *(make_line() for _ in range(150)), "", None],
        )
    ]
    files += [
        (account, "a.csv", None, [make_line() for _ in range(20)])
        for account in ACCOUNTS[3:]
    ]
    malformed = [
        "2025-02-30,x,1,,c",
        "2025-07-01T10,x,1,,c",
        '2025-07-01,x"y,1,,c',
        '2025-07-01,"x,1,,c',
        "a,b",
        ",,,,,",
    ]
    files += [
        (7, f"flaw{i}.csv", False, [make_line(), line, make_line(), " "])
        for i, line in enumerate(malformed)
    ]
    files += [
        (8, "large.csv", False, [header, make_line()]),
        (8, "empty.csv", True, [header]),
    ]
    files += [(55, "a.csv", True, [make_line()] * 3)]
    lines = [
        (*file[:3], line_no, text)
        for file in files
        for line_no, text in enumerate(file[3], start=1)
    ]
    return [(FIRST_ID + 2 * i, *fields) for i, fields in enumerate(lines)]


def _make_messages(rng: Random) -> list[tuple]:
    rows = []
    for i in range(220):
        day, merchant = rng.choice(RECENT_DAYS), rng.choice(
            ["Pizza Place", "Corner Market #12", "Library", "4321"]
        )
        sentence = f"Used for ${rng.choice(['12.50', '120.40', '45.00', '0.01', '1,200.00'])} at {merchant}"
        html = f" <p><!-- for $9.99 at X. --><STYLE>p>a{{}}</STYLE>{sentence.replace(' ', '&nbsp;', 2)}.</p>&amp;lt;"
        bodies = [
            (f"{sentence} on your card", None),
            (f"{sentence}.", html),
            ("", html),
            (html, None),
        ]
        body = rng.choice([*bodies * 4, (None, None), ("\u2003", html), (None, "")])
        standard_header = f"{day:%a, %d %b %Y} 23:30 -0400"
        date_header = rng.choice(
            [standard_header] * 12 + [f"{day:%d %b %Y}".upper(), "31 Sep 2025", None]
        )
        sender = rng.choice(
            [BANK_SENDER] * 10
            + [f"Bank <{BANK_SENDER.upper()}>", "friend@mail.example", None]
        )
        landed_at = datetime.combine(day, datetime.max.time()) + timedelta(
            days=rng.choice([-40, 0, 0, 1, 7, 8, 60])
        )
        rows.append(
            (
                FIRST_ID + i,
                rng.choice([*ACCOUNTS, 66]),
                str(i),
                sender,
                date_header,
                *body,
                landed_at,
            )
        )
    return rows + rows[::7]


def _make_reviews(rng: Random, seqs: list[int]) -> list[tuple]:
    verdicts = [True, False, False, None]
    return [
        (i, rng.choice([*seqs, -1]), rng.choice(verdicts), datetime(2025, 1, 1))
        for i in range(300)
    ]


def _make_month_files(rng: Random) -> list[tuple]:
    def make_record(month: str) -> dict:
        day = f"{month}-{rng.choice(['01', '14', '15'])}"
        fields = {
            "date": rng.choice(
                [day, day, f"{day} 00:00:00", "NaT", "2025-02-30", None]
            ),
            "merchant_clean": rng.choice([*MERCHANT_NAMES, 12]),
            "amount": rng.choice([*map(float, AMOUNTS), -45, "-12.50", None]),
            "category": rng.choice(CATEGORIES),
            "source": rng.choice(SOURCE_TAGS),
            "memo": {"note": ["é", 1]},
        }
        return {name: value for name, value in fields.items() if rng.random() < 0.95}

    files = [
        (
            account,
            f"{month}.json",
            json.dumps(
                [make_record(month) for _ in range(size)], indent=rng.choice([None, 2])
            ),
        )
        for account, size in ((ACCOUNTS[0], 60), (7, 8))
        for month in MONTH_KEYS
    ]
    edge_cases = [
        "[]",
        '[{"amount": 1}, {"amo',
        None,
        "",
        '{"amount": 1}',
        "[{}] []",
        "[{}, 3]",
        "[{}, null]",
        " [{}] ",
    ]
    files += [(8, f"2025-{9 - i:02d}.json", text) for i, text in enumerate(edge_cases)]
    files += [(-9, "2025-07 copy.json", "[{}]"), (-9, "2025-13.json", "[{}]")]
    files += [(7, "2025-08.json", files[1][2]), (7, "2025-09.json", '[{"cut": ')]
    return [(FIRST_ID + i, *file) for i, file in enumerate(files)]


def _make_vector(rng: Random) -> list | None:
    vector = [float(rng.randrange(3)) for _ in range(4)] + [0.25] * 60
    invalid_vectors = [
        None,
        [],
        vector[:32],
        *([bad_value, *vector[1:]] for bad_value in (None, nan, inf, -inf)),
    ]
    return vector if rng.random() < 0.85 else rng.choice(invalid_vectors)


def _documents(rng: Random) -> list[tuple]:
    rows = []
    for i in range(260):
        record = {
            "date": "2025-07-01",
            "merchant_clean": rng.choice(MERCHANT_NAMES),
            "amount": -12.5,
            "category": "Food",
        }
        doc_type, text = rng.choice(
            [("transaction", json.dumps(record))] * 4 + [("month", str([record] * 12))]
        )
        month = rng.choice([*MONTH_KEYS, None])
        text = rng.choice([text] * 8 + [None])
        rows.append(
            (
                FIRST_ID + i,
                rng.choice(ACCOUNTS),
                doc_type,
                month,
                text,
                _make_vector(rng),
            )
        )
    return rng.sample(rows, len(rows))


def _make_requests(rng: Random) -> list[tuple]:
    texts = [
        "pizza in 2025-08",
        "pizza in 2025-08",
        "FOOD food Other?",
        "2025-09",
        "nothing shared",
        "",
        None,
    ]
    return [
        (
            i,
            rng.choice([*ACCOUNTS, 66]),
            rng.choice([*MONTH_KEYS, None]),
            rng.choice(texts),
            _make_vector(rng),
        )
        for i in range(60)
    ]


def _make_replies(rng: Random) -> list[tuple]:
    def maybe_corrupt(fields: dict) -> dict:
        if rng.random() < 0.2:
            fields[rng.choice(list(fields))] = rng.choice(
                [None, "12", "12%", 3, True, [], [1], ["x"], {}]
            )
        return {name: value for name, value in fields.items() if rng.random() < 0.99}

    def make_category() -> dict:
        amounts = {
            "monthly_spend": rng.choice([-150.0, 0, "-60.5"]),
            "budget": rng.choice([120, 0, 100.5]),
        }
        stats = {
            "overspend_percent": rng.choice([25.0, 100]),
            "rolling_mean": 1e-7,
            "rolling_std": 2,
        }
        return maybe_corrupt(
            {"category": rng.choice(CATEGORIES), "anomalies": [], **amounts, **stats}
        )

    rows = []
    for i in range(200):
        entries = [make_category() for _ in range(rng.randrange(3))]
        text = json.dumps(
            maybe_corrupt(
                {
                    "month": "July",
                    "total_spend": -1.5,
                    "categories": entries,
                    "recommendations": "",
                }
            )
        )
        wrapped = [
            f"Sure!\n```json\n{text}\n```\nMore ``` here",
            f"```{text}```",
            f" {text}\n",
        ]
        malformed = [f"```json{text}", f"{text} Done.", text[:-1], f"[{text}]", None]
        reply = rng.choice([text] * 6 + wrapped * 2 + malformed)
        rows.append((i, rng.choice(ACCOUNTS), rng.choice(MONTH_KEYS), reply))
    return rows
