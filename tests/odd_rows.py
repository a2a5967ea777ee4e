"""Small input tables covering edge cases. All values are synthetic.

They include nulls, duplicate rows, orphaned foreign keys, ids beyond 32 bits, ties, timestamps on window boundaries,
and skewed keys: one display, user, page, ad, product and person each account for about a third of their table.
"""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rankflow.functions.times import DAY_MS, HOUR_MS
from rankflow.sources.schemas import LAYOUTS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
}
USERS = [
    None,
    "",
    "robot",
    "robot",
    "robot",
    "robot",
    "Robot",
    " robot",
    "00123",
    "1e5",
    'a,"b"',
    "é",
    "😀",
    "ｚ",
]
FEATURES = "bias group_1 activity_category char_1_x char_1_y char_9_y char_10 char_38 day_x x isweekend_y".split()
CODES = [None, 0, 1, 2, 7, 9999999, 123456789, 2**40]
PLATFORMS = [
    "1",
    "1",
    "2",
    "2",
    "3",
    "007",
    None,
    "",
    "\\N",
    " 1",
    "1\n",
    "-1",
    "1234567890",
    "٣",
]
GEO_LOCATIONS = [
    "US>CA>807",
    "US>CA",
    "US",
    "U",
    "",
    None,
    "--",
    "A>B>C>D",
    ">>x",
    "😀é>x",
    " us>ca ",
]
TEXTS = [
    None,
    "",
    " \t ",
    "an an bolt",
    "Angle  BRACKET",
    'Fittings, 1/2" bolts,\\',
    "batteries\N{NO-BREAK SPACE}running\N{EM SPACE}skies",
    "first line\r\nsecond\rthird\n",
    "CAFÉ ½ in. 🔧 部品",
    "100% a_b .* (12-Pack)",
    "''s ' the dogs'",
]
CATEGORIES = [
    "type 1",
    "type 1",
    "type 2",
    "group 2",
    "type 007",
    None,
    "",
    "type",
    "type  3",
    "type 3\n",
    "type -1",
]


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write each table's rows to ``<table>.parquet`` and return the directory path."""
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def write_rows(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Write rows to one Parquet file with the table's declared schema."""
    fields = [field_ddl.split() for field_ddl in LAYOUTS[table_name].schema.split(",")]
    schema = pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def generate_edge_case_rows() -> dict[str, list[tuple]]:
    """Generate deterministic rows for all input tables."""
    rng = random.Random(7)
    return (
        _generate_click_tables(rng)
        | _generate_search_tables(rng)
        | _generate_activity_tables(rng)
    )


def _generate_click_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    ads = [-3, *range(1, 120), 2**40]
    pages = [1, 1, 1, 2, 3, 4, 5, 6, 2**35]

    def sample_timestamp() -> int:
        return (
            choice([0, 0, 6, 7, 11, 11, 14]) * DAY_MS
            + choice(range(-1, 6)) * HOUR_MS // 2
            + choice([-1, 0, 0, 1, 2])
        )

    def sample_ads(display_id: int) -> list[int]:
        return (
            ads
            if display_id % 100 == 27
            else sorted({1, *rng.sample(ads[:12], choice([0, 1, 2, 4])), choice(ads)})
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * 40
        return rng.sample(rows, len(rows))

    train = [
        (display_id, ad, int(rng.random() < 0.3))
        for display_id in range(1, 91)
        for ad in sample_ads(display_id)
    ]
    test = [
        (display_id, ad)
        for display_id in [*range(88, 130), 2**50]
        for ad in sample_ads(display_id)
    ] + [(99, 500), (98, 501)]
    displays = [
        (
            n,
            choice(USERS),
            choice(pages),
            sample_timestamp(),
            choice(PLATFORMS),
            choice(GEO_LOCATIONS),
        )
        for n in range(1, 135)
        if n % 13
    ]
    tag_types = ["topic", "category", "Category"]
    confidences = [0.0, 0.5, 0.51, 0.9, 0.9]
    tags = [
        (
            choice([1, 1, 2, 3, 5]),
            choice(tag_types),
            choice([9, 10, 11]),
            choice(confidences),
        )
        for _ in range(40)
    ]
    candidate_lists = [
        "",
        "  ",
        "3 1 2",
        "2  2 1 ",
        "x 7 1.5 99999999999999999999 007 -3 +4",
        f"501\t500\n{2**40}",
        "1,2",
    ]
    return {
        "clicks_train": add_duplicates(train),
        "clicks_test": add_duplicates(test),
        "candidate_lists": list(enumerate(candidate_lists)),
        "displays": add_duplicates(displays),
        "promoted_content": [
            (ad, choice(pages), choice([None, 1, 2]), choice([1, 1, 2, 3]))
            for ad in [*ads, 500]
            if ad % 9
        ],
        "page_views": add_duplicates(
            [
                (choice(USERS), choice([*pages[:-2], 77]), sample_timestamp())
                for _ in range(400)
            ]
        ),
        "documents_meta": [
            (1, "10", "20"),
            (2, None, "20"),
            (3, "", ""),
            (4, "010", None),
            (88, "1", "2"),
        ],
        "documents_tags": [*tags, (99, "other", 1, 0.9)],
    }


def _generate_search_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    products = [4] * 7 + list(range(14))
    ratings = [None, 1.0, 2.33, 3.0]
    return {
        "search_pairs": [
            (n, choice(products), choice(TEXTS), choice(TEXTS), choice(ratings))
            for n in range(150)
        ],
        "product_descriptions": [*enumerate(TEXTS), (11, "filler " * 20_000 + "bolts")],
    }


def _generate_activity_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice

    def sample_categories(count: int) -> list[str | None]:
        rare_categories = [
            "type 9999999",
            "type 123456789",
            "type 1234567890",
            *(f"type {n}" for n in range(10, 30)),
        ]
        return [
            choice(rare_categories if rng.random() < 0.1 else CATEGORIES)
            for _ in range(count)
        ]

    def sample_date() -> date:
        return date(2023, 12, 25) + timedelta(days=choice(range(70)))

    def sample_attributes() -> list:
        return [*rng.choices([True, False], k=28), choice([0, 50, 50, 100])]

    person_ids = [0] * 30 + list(range(60))
    return {
        "activities": [
            (
                f"a{n}",
                f"p{choice(person_ids)}",
                sample_date(),
                *sample_categories(11),
                choice([None, 0, 1]),
            )
            for n in range(120)
        ],
        "people": [
            (f"p{n}", sample_date(), *sample_categories(10), *sample_attributes())
            for n in range(65)
            if n % 10 != 9
        ],
        "outcome_model": [
            (3 * n, choice(FEATURES), choice(CODES), rng.uniform(-0.1, 0.1))
            for n in range(150)
        ],
    }
