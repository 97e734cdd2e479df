"""Small synthetic raw tables for tests, in which nearly every value is an edge case."""

import random
from datetime import date, timedelta

from prizeledger.schemas import CONTEST_HEADERS, FINDING_HEADERS
from tests.support import to_csv_bytes, utc_timestamp

BLANK_VALUES = [None, "", " \t", "\N{NO-BREAK SPACE}"]
WHITESPACE_PADDING = [
    "",
    "",
    "",
    " ",
    "\r\n",
    "\x1f",
    "\N{IDEOGRAPHIC SPACE}",
    "\N{LINE SEPARATOR}",
]
CONTEST_IDS = [*map(str, range(1, 25)), "12b", "12B", "open-1"]
HANDLES = [
    "ann",
    "Ann",
    "ANN",
    "bob",
    "quorvex_bot",
    "Quorvex_bot",
    "Ørla",
    "ørla",
    "Жук",
    "猫",
    "🦉",
    "ｚ",
    'a,"b"',
    "back\\slash\\",
    "two\nlines",
    "null",
    "#tag",
    *[f"h{number}" for number in range(20)],
]
SPONSORS = [
    "Acme",
    "acme",
    "Unknown",
    "Bolt, Ltd",
    "Ténva",
    *[f"S{number}" for number in range(3)],
]
TIMESTAMPS = [
    "2021-01-03",
    "2021-01-03T00:00:00.000Z",
    "2021-01-03 09:30",
    "2021-12-31T23:30:00-05:00",
    "2019-12-31T23:59:59Z",
    "2020-01-01",
    "starts on 2021-02-07",
    "FEB 7, 2021",
    "March 1, 2021",
    "4/5/2021",
    "13/05/2021",
    "2022-01-02",
    "2024-12-30T20:00:00.1234567Z",
    "2024-12-30",
    "2024-10-02",
    "2024-01-01",
    "2023-02-30",
    "2021",
    "TBD",
]
NUMBERS = [
    "0",
    "1",
    "1",
    "2",
    "3",
    "0.5",
    "0.005",
    "0.015",
    "1.005",
    "500",
    "1,500",
    "2500",
    "5000",
    "999,999",
    "-1",
    "-2500.5",
    "+7.",
    ".25",
    "1e3",
    "2.5E-3",
    "0.00000000006",
    "1e18",
    "$5",
    "12d",
    "1_000",
    "NaN",
    "Infinity",
    "n/a",
]
FINDINGS = ["H-01", "h-01", "H-02", "M-01", "m-02", "L-01", "G-01", "Q-01", "H01"]
AMOUNTS = ["$50,000 USD", "$31.5k", "$ 900", "17 ORV", "$0", "up to $5,000.50 + $20"]
REPOS = [
    "https://Git.Example.org/Audit-Org/Vault/tree/main",
    "https://example.org/x/b//",
    "c?y=1",
    "/",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def sample_value(values: list[str], blank_rate: float = 0.06) -> str | None:
        return (
            rng.choice(BLANK_VALUES)
            if rng.random() < blank_rate
            else rng.choice(WHITESPACE_PADDING)
            + rng.choice(values)
            + rng.choice(WHITESPACE_PADDING)
        )

    def make_contest(contestid: str | None) -> dict:
        return {
            "contestid": contestid,
            "title": sample_value(['The "core", part 2', "監査"]),
            "sponsor": sample_value(SPONSORS),
            "details": sample_value(
                ["one\r\ntwo\rthree", "long " * 5_000], blank_rate=0.5
            ),
            "start_time": sample_value(TIMESTAMPS),
            "end_time": sample_value(TIMESTAMPS),
            "amount": sample_value(AMOUNTS),
            "repo": sample_value(REPOS),
            "findingsrepo": sample_value(REPOS),
            "hide": sample_value(["True", "False"], blank_rate=0.3),
            "league": sample_value(["core", "CORE", "vault"]),
        }

    def make_finding() -> dict:
        return {
            "contest": sample_value(
                [*CONTEST_IDS, "07", "7.0", "new", *["open-1"] * 12]
            ),
            "handle": sample_value([*HANDLES, *["quorvex_bot"] * 8]),
            "finding": sample_value(FINDINGS),
            "risk": sample_value(["3", "g"]),
            "awardcoin": sample_value(["USD", "usd", "ORV"], blank_rate=0.2),
            **{
                name: sample_value(NUMBERS)
                for name in ("score", "pie", "split", "slice", "award", "awardusd")
            },
        }

    def make_export(rows: list[dict]) -> list[dict]:
        """Assign increasing row numbers with gaps of varying size, then randomize the row order."""
        row_no, numbered_rows = -(2**41), []
        for row in rows:
            row_no += rng.choice([1, 1, 1, 70_000, 2**40])
            numbered_rows.append({"row_no": row_no, **row})
        return rng.sample(numbered_rows, len(numbered_rows))

    def make_feed(rows: list[dict]) -> list[dict]:
        """Simulate early, late and duplicate deliveries. A redelivered message may have a different payload."""
        deliveries = []
        for message_id, row in enumerate(rows):
            offset = timedelta(minutes=30 * rng.randrange(60), seconds=rng.randrange(2))
            published_at = utc_timestamp("2026-01-01T22:00") + offset
            received_at = published_at + timedelta(
                hours=rng.choice([-1, 0, 1, 24, 24.001, 90])
            )
            metadata = {
                "message_id": message_id,
                "published_at": published_at if rng.random() > 0.05 else None,
            }
            deliveries += [
                {**row, **metadata, "received_at": received_at}
            ] * rng.choice([1, 1, 1, 2])
            if rng.random() < 0.3:
                redelivered_at = received_at + timedelta(hours=rng.choice([0.01, 500]))
                deliveries.append(
                    {**rng.choice(rows), **metadata, "received_at": redelivered_at}
                )
        return rng.sample(deliveries, len(deliveries))

    contests = [
        make_contest(sample_value([contestid], blank_rate=0))
        for contestid in CONTEST_IDS
    ] + [make_contest(blank) for blank in BLANK_VALUES]
    findings = [make_finding() for _ in range(500)]
    findings += findings[:30] + [
        {**row, "handle": "twin"} for row in findings if "bob" in str(row["handle"])
    ]
    revisions = [
        make_contest(sample_value(["1", "2", "open-1", "new"])) for _ in range(12)
    ]
    return {
        "contests": contests,
        "findings": make_export(findings),
        "prior_contests": [
            make_contest(row["contestid"]) if rng.random() < 0.3 else row
            for row in contests[2:]
        ],
        "prior_findings": make_export(
            [make_finding() if rng.random() < 0.1 else row for row in findings[20:]]
        ),
        "contest_feed": make_feed(rng.choices(revisions, k=80)),
        "finding_feed": make_feed([make_finding() for _ in range(250)]),
        "export_files": _make_downloads(contests, findings),
        "saved_filters": _make_saved_filters(),
    }


def _make_downloads(contests: list[dict], findings: list[dict]) -> list[dict]:
    contests_csv = to_csv_bytes(CONTEST_HEADERS, contests)
    findings_csv = to_csv_bytes(FINDING_HEADERS, findings[:200])
    contests_with_duplicates = [
        *contests,
        contests[0],
        {**contests[1], "title": "Relisted"},
    ]
    downloads = [
        [("contests", contests_csv), ("findings", findings_csv)],
        [
            ("contests", to_csv_bytes(CONTEST_HEADERS[::-1], contests[:9])),
            *[("findings", findings_csv)] * 2,
        ],
        [
            ("contests", to_csv_bytes(CONTEST_HEADERS, contests_with_duplicates)),
            ("findings", findings_csv),
        ],
        [
            ("contests", contests_csv),
            ("contests", to_csv_bytes(("contestid",), contests[:1])),
            ("findings", b""),
        ],
        [
            ("contests", to_csv_bytes(CONTEST_HEADERS, contests_with_duplicates)),
            ("findings", None),
        ],
        [("findings", findings_csv), ("notes", contests_csv)],
        [("contests", b""), ("findings", to_csv_bytes(FINDING_HEADERS, []))],
    ]
    files = [
        (download_id, *file)
        for download_id, download in enumerate(downloads, 1)
        for file in download
    ]
    return [
        {
            "file_id": file_id,
            "download_id": download_id,
            "kind": kind,
            "url": f"https://exports.example.org/{download_id}/{kind}.csv",
            "fetched_at": utc_timestamp("2026-01-01"),
            "payload": payload,
        }
        for file_id, (download_id, kind, payload) in enumerate(files, 1)
    ]


def _make_saved_filters() -> list[dict]:
    filters = [
        {},
        {
            "start_date": date(2021, 1, 3),
            "end_date": date(2024, 12, 30),
            "top_n": 1_000,
        },
        {
            "start_date": date(2021, 1, 3),
            "end_date": date(2021, 1, 3),
            "sponsors": [],
            "top_n": -1,
        },
        {"start_date": date(2024, 1, 1), "end_date": date(2021, 1, 1)},
        {"start_date": date(2030, 1, 1), "coins": ["USD", "USD", None], "top_n": 7},
        {
            "sponsors": ["Acme", "Acme", "Unknown", None, ""],
            "handles": ["ann", "Bob", "жук"],
        },
        {"sponsors": [None]},
        {"sponsors": [""]},
        {"handles": [None], "coins": ["nothing"]},
    ]
    return [
        {"filter_id": filter_id, **values}
        for filter_id, values in enumerate(filters, 1)
    ]
