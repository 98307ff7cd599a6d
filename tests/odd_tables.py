"""Small edge-case tables for tests. All names, accounts and malformed lines are synthetic."""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta
from itertools import cycle, islice
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2025, 3, 1, tzinfo=UTC)
LARGEST_ID, SMALLEST_ID = 2**63 - 1, -(2**63)

TEXTS = [
    "Don't stop, don't!",
    "",
    "   ",
    " leading  and trailing  ",
    "\N{KELVIN SIGN}elvin \u0130stanbul caf\u00e9 cafe\N{COMBINING ACUTE ACCENT} it\u2019s",
    "\ufefftabs\tand\N{NO-BREAK SPACE}no-break spaces 123abc456",
    "''' a'b'c 'quoted'",
    "line\N{LINE SEPARATOR}separator\u0085and\rreturn",
    "\u30cc\u30db \U0001f600 \ufffd",
    "z" * 3000,
    "the The THE " * 500,
    "Don't stop, don't!",
]

RATING_CSV_LINES = [
    "userId,movieId,rating,timestamp",
    "1,1,4.5,2000000000",
    "1,1,4.5,2000000000",
    "1,1,5,2000000000",
    "2,2,0.5,0",
    "777,3,1.0,5",
    "007,0002,05.000,9",
    "999999999999999999,1,3,999999999999999999",
    "9999999999999999999,1,3,1",
    "-9223372036854775808,2147483648,-2147483648,9223372036854775808",
    "1,1,0.4,1",
    "1,1,5.01,1",
    "1,1,3.,1",
    "1,1,.5,1",
    "1,1,NaN,1",
    "1,1,1e0,1",
    "1, 1,3,1",
    "+1,1,3,1",
    '"1",1,3,1',
    "\u0661,1,3,1",
    "1,1,3,1\n",
    "1,1,3,1\r",
    ",,,",
    "1,1,3",
    "1,1,3,1,",
    "1;1;3;1",
    "",
    "userId,movieId,rating,timestamp",
]

PASSENGER_CSV_LINES = [
    "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked",
    '1,0,3,"Voru, Mr. Tam",male,22,1,0,007,7.25,,S',
    '1,0,3,"Voru, Mr. Tam",male,22,1,0,007,7.25,,S',
    '"2","1","","Lin, ""Bo""",female,"0.5",,,"",,back\\slash, ',
    '3,1,1,"""",",",1,1,1,"\\",1,"""""",Q',
    "4,,,,,,,,,,,",
    '5,0,3,"' + 'long ""name"" ' * 3000 + '",male,1,1,1,t,1,c,S',
    ',0,3,"No id",male,1,1,1,t,1,c,S',
    '"",0,3,"No id",male,1,1,1,t,1,c,S',
    '6,0,3,"Unclosed,male,1,1,1,t,1,c,S',
    '7,0,3,Stray"quote,male,1,1,1,t,1,c,S',
    '8,0,3,"Closed"early,male,1,1,1,t,1,c,S',
    '9,0,3, "Padded",male,1,1,1,t,1,c,S',
    "10,-1,3,Negative,male,1,1,1,t,1,c,S",
    "11,0,3,Words,male,old,1,1,t,1,c,S",
    "12,0,3,Point,male,1.,1,1,t,1,c,S",
    "13,0,1234567890,Overlong,male,1,1,1,t,1,c,S",
    "14,0,3,Extra,male,1,1,1,t,1,c,S,",
    "15,0,3,Cut",
    "",
]

POS_LINES = [
    "transId, productid, price",
    "t1, Milk, 2$",
    "t1, Milk, 2$",
    "t2,Milk,2.5",
    " t3 ,  Milk  ,  -0.01$  ",
    ", milk, 0",
    "t4, \tMilk, -0",
    "t5, Cr\u00e8me br\u00fbl\u00e9e, 999999999.99$",
    "t5, Cr\u00e8me br\u00fbl\u00e9e, 999999999.98$",
    "t6,  , 1$",
    "t7, Milk, 1234567890",
    "t8, Milk, 1.234",
    "t9, Milk, 1.",
    "t10, Milk, 1,50$",
    "t11, Milk, 1 $",
    "t12, Milk, $1",
    "t13, Milk, 1$$",
    "t14, Milk, 1$\n",
    "t15, Milk",
    "",
    *(f"t, Bread, {cents / 100:.2f}$" for cents in range(1, 201)),
]


def _files(**lines_by_file):
    return [
        (file_name, line_number, line)
        for file_name, lines in lines_by_file.items()
        for line_number, line in enumerate(lines, start=1)
    ]


def _make_random_rows(n_rows, *choices):
    """Generate rows with a unique ID and values sampled from each column's ``choices``."""
    rng = random.Random(n_rows)
    ids = [LARGEST_ID, SMALLEST_ID, *range(n_rows - 2)]
    return [(row_id, *(rng.choice(values) for values in choices)) for row_id in ids]


def _make_ratings():
    rng = random.Random(1)
    users = [None, 4169, LARGEST_ID, SMALLEST_ID, *range(14)]
    movies = [None, LARGEST_ID, -5, 99, *range(14)]
    ratings = [
        None,
        nan,
        inf,
        -inf,
        -1.0,
        0.0,
        -0.0,
        10.0,
        *(step / 2 for step in range(1, 11)),
    ]
    timestamps = [None, 0, -1, 1_500_000_000, 1_700_000_000, LARGEST_ID]
    random_rows = [
        tuple(map(rng.choice, (users, movies, ratings, timestamps))) for _ in range(400)
    ]
    high_ratings = [
        (user, movie, 5.0, 1) for user in range(100, 106) for movie in range(100, 112)
    ] * 6
    low_ratings = [
        (user, movie, 0.5, 2) for user in range(100, 106) for movie in range(100, 112)
    ]
    sparse_ratings = [(200 + i, 200 + i % 17, 3.0, 3) for i in range(30)]
    return [
        *random_rows,
        *high_ratings,
        *low_ratings,
        *sparse_ratings,
        (None, 14, None, None),
        *[(1, 1, 4.5, 7)] * 450,
    ]


def _make_transactions():
    rng = random.Random(2)
    rows_by_key = {}
    for _ in range(300):
        key = (rng.choice([LARGEST_ID, SMALLEST_ID, *range(150)]), rng.randrange(40))
        rows_by_key[key] = (
            key[0],
            rng.choice([None, 999, LARGEST_ID, *[1] * 8, *range(12)]),
            rng.choice([None, START, START + timedelta(seconds=1)]),
            START + timedelta(hours=key[1]),
            rng.choice([None, "close", "CLOSE", "card", "card", "fee", ""]),
            rng.choice([None, 0, -250, 10**15]),
        )
    rows = list(rows_by_key.values())
    return rows + rows[:40]


def _make_tables():
    amounts = [None, nan, inf, -inf, 0.0, -0.0, -9999.0, 0.1, 0.2, 1e16]
    flags = [None, True, False]
    languages = ["en", None, "", "EN"]
    accounts = [
        "TES",
        "TESTER1",
        "test-1",
        "TMP_1",
        "TMPX1",
        "ZZ.1",
        "ZZA1",
        " TEST",
        "R-1",
    ]
    names = [
        None,
        "",
        " padded ",
        'a "quoted", name;',
        "back\\",
        "two\nlines\r\n",
        "#\u00e9\r",
    ]
    offsets = [0, 4.999999, 5, 5, 5.000001, 9, 10, 600, -1, -2e9 - 1]
    return {
        "text_lines": [
            *_files(**{"a.txt": TEXTS, "A.txt": TEXTS[:5]}),
            *_files(**{"no words/%+ \u00e9": ["", "42"], "": ["b a"]}),
            ("late start", 7, "first"),
            ("late start", 9, "second"),
        ],
        "documents": [
            (doc_id, text, lang, "web", None)
            for doc_id, (text, lang) in enumerate(
                zip([*TEXTS, None] * 2, cycle(languages))
            )
        ],
        "stream_lines": [
            (line_id, START + timedelta(seconds=offset), text)
            for line_id, (offset, text) in enumerate(
                islice(zip(cycle(offsets), cycle(TEXTS)), 50)
            )
        ],
        "ratings": _make_ratings(),
        "movies": _make_random_rows(
            18,
            [None, "", "Same (1999)", "Same (1999)", 'With, "marks"'],
            [
                None,
                "",
                "|",
                "drama",
                "drama|drama|",
                "Drama|crime",
                " drama|crime|drama",
            ],
        ),
        "rating_csv": [
            *_files(
                mixed=RATING_CSV_LINES,
                whole=["a,,c", "1,2147483647,", "-0,-2147483649,", "1,2"],
                wide=["x,y", "9223372036854775807,NaN", "9223372036854775808,-1.5"],
                header_only=RATING_CSV_LINES[:1],
                blank=["", "", "5"],
            ),
            ("headless", 2, "3,3,3,3"),
        ],
        "passenger_csv": _files(one=PASSENGER_CSV_LINES, two=PASSENGER_CSV_LINES[:2]),
        "retail_csv": _files(
            one=POS_LINES, two=POS_LINES[:4], three=POS_LINES[:1], four=[""]
        ),
        "passengers_train": _make_random_rows(
            400,
            [None, -1, 2, *[0, 1] * 6],
            [None, -1, 10, *[1, 2, 3] * 3],
            names,
            [None, "", "male ", "\ufffd", "\U0001f600", *["male", "female"] * 4],
            [None, 0.0, -0.0, -3.0, 0.42, 30.0, 1e-300],
            [None, -1, 8, *[0, 1] * 4],
            [None, 0],
            [None, "", "007", "1e3"],
            [*amounts, 7.99, -7.99, 2147483647.9, 2147483648.0, -2147483648.9],
            [None, "", "null", '""'],
            [None, "", " ", "s", "a=b", *"SSSCCQ"],
        ),
        "passengers_test": _make_random_rows(
            120,
            [0],
            [None, 4, 1, 2, 3, 3],
            names,
            [None, "", "Female", *["male", "female"] * 3],
            [None, 0.0, nan, 1e6],
            [None, 0, 0, 1, 1, 2**31 - 1],
            [None],
            [None],
            [None],
            [None],
            [None, "", "B", " ", *"SCQ"],
        ),
        "account_holders": _make_random_rows(
            200,
            [None, "", *accounts],
            [
                None,
                "",
                "Ana",
                "ana",
                "Ana ",
                "Ren\u00e9",
                "Rene\N{COMBINING ACUTE ACCENT}",
            ],
            [None, 0, -1, 1, 40, 2**31 - 1],
            [None, "", "F", "M", "f", "M "],
            [None, "", "R", "B", "P", "S", "b"],
            [
                None,
                "",
                "1909-12-31",
                "1910-01-01",
                "2200-01-01",
                "2200-01-01 00:00:01",
                "2",
                "n/a",
            ],
            [
                None,
                date(1, 1, 1),
                date(1909, 12, 31),
                date(1910, 1, 1),
                date(2200, 1, 1),
                date.max,
            ],
            [
                None,
                datetime(1909, 12, 31, 23, 59, 59, tzinfo=UTC),
                datetime(1910, 1, 1, tzinfo=UTC),
                datetime(2200, 1, 1, tzinfo=UTC),
                datetime(2200, 1, 1, 0, 0, 0, 1, tzinfo=UTC),
            ],
            *[amounts] * 4,
            *[flags] * 3,
        ),
        "bank_transactions": _make_transactions(),
    }


def write_tables(output_dir: Path, schemas_from: str, empty: bool = False) -> str:
    """Write each table to ``output_dir`` as Parquet, using the schemas in directory ``schemas_from``."""
    for name, rows in _make_tables().items():
        schema = pq.read_schema(f"{schemas_from}/{name}.parquet").remove_metadata()
        records = (
            [] if empty else [dict(zip(schema.names, row, strict=True)) for row in rows]
        )
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
