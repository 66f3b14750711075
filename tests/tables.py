"""Build small input tables for tests. All companies, domains and numbers are synthetic."""

import random
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from firmweave.sources.catalog import SOURCES, Source

START_TIME = datetime(2025, 3, 1, tzinfo=UTC)

_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_ID = pa.int64()
_FLAG = pa.bool_()
_ENVELOPE_COLUMNS = {
    "update_id": _ID,
    "change_type": _TEXT,
    "changed_at": _TIME,
    "received_at": _TIME,
}
_PAIR_COLUMNS = (
    *(f"social_{column}" for column in ("name", "categories", "phone", "address")),
    *(f"listing_{column}" for column in ("name", "category", "phone", "address")),
)
_ROW_COLUMNS = tuple(
    f"{side}_{column}"
    for side in "ab"
    for column in ("source", "domain", "name", "phone", "address")
)
_REGIONS_TYPE = pa.list_(pa.struct({"region_code": _TEXT, "region_name": _TEXT}))

SCHEMAS = {
    **{source.name: dict.fromkeys(source.columns, _TEXT) for source in SOURCES},
    **{
        f"{source.name}_updates": _ENVELOPE_COLUMNS
        | dict.fromkeys(source.columns, _TEXT)
        for source in SOURCES
    },
    "export_files": {
        "file_id": _ID,
        "source": _TEXT,
        "delivered_at": _TIME,
        "content": _TEXT,
    },
    "pair_reviews": {
        "review_id": _ID,
        **dict.fromkeys(_PAIR_COLUMNS, _TEXT),
        "same_place": _FLAG,
        "holdout": _FLAG,
    },
    "row_reviews": {
        "review_id": _ID,
        **dict.fromkeys(_ROW_COLUMNS, _TEXT),
        "same_place": _FLAG,
        "holdout": _FLAG,
    },
    "domain_reviews": {"domain": _TEXT, "kind": _TEXT, "holdout": _FLAG},
    "countries": {
        "country_code": _TEXT,
        "country_name": _TEXT,
        "dial_code": _TEXT,
        "regions": _REGIONS_TYPE,
    },
    "legal_forms": {"word": _TEXT, "lang": _TEXT},
}


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Append a Parquet file to each named table, with nulls for omitted columns. Create other tables empty if missing."""
    assert rows.keys() <= SCHEMAS.keys()
    for name, columns in SCHEMAS.items():
        table_dir = data_dir / f"{name}.parquet"
        if name in rows or not table_dir.exists():
            assert all(row.keys() <= columns.keys() for row in rows.get(name, ()))
            table_dir.mkdir(parents=True, exist_ok=True)
            part_path = table_dir / f"{len(list(table_dir.iterdir())):03}.parquet"
            pq.write_table(
                pa.Table.from_pylist(rows.get(name, []), pa.schema(columns)), part_path
            )
    return str(data_dir)


def make_message(
    update_id: int,
    hour: float,
    change_type: str = "upsert",
    delay: float = 0,
    **record: str,
) -> dict:
    """Build a change event that occurs ``hour`` hours after ``START_TIME`` and is received ``delay`` hours later."""
    changed_at, received_at = (
        START_TIME + timedelta(hours=hours) for hours in (hour, hour + delay)
    )
    return dict(
        update_id=update_id,
        change_type=change_type,
        changed_at=changed_at,
        received_at=received_at,
        **record,
    )


def make_delivery(file_id: int, source: str, content: str, hour: float = 0) -> dict:
    """Build a landing table row for a file delivered ``hour`` hours after ``START_TIME``."""
    return {
        "file_id": file_id,
        "source": source,
        "delivered_at": START_TIME + timedelta(hours=hour),
        "content": content,
    }


def to_csv_text(
    source: Source,
    rows: list[dict],
    header: list[str] | None = None,
    line_end: str = "\n",
) -> str:
    """Serialize rows in the source's CSV dialect with minimal quoting."""

    def format_field(value: str | None) -> str:
        if value is None:
            return ""
        needs_quotes = value == "" or any(
            character in value for character in f'{source.separator}"\n'
        )
        return '"' + value.replace('"', '\\"') + '"' if needs_quotes else value

    header = header or list(source.columns)
    lines = [
        header,
        *([format_field(row.get(name.lower())) for name in header] for row in rows),
    ]
    return "".join(source.separator.join(line) + line_end for line in lines)


def to_multiset(rows: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of tuples, ignoring row order but counting duplicates."""
    return Counter(map(tuple, rows.select(*columns or ["*"]).collect()))


# Low-cardinality pools make matches, ties and conflicts frequent. Many values are deliberately malformed.
_BLANKS = [None, None, "", " ", "\t"]
_VALUE_POOLS = {
    "domain": [
        *(f"firm{i}.example" for i in range(70)),
        *(
            "Firm1.example",
            " firm2.example",
            "https://www.firm3.example/a?b",
            "firm4.example.",
            "firm5.example\n",
        ),
        *(
            "www.firm6.example",
            "localhost",
            "n/a",
            "bücher.example",
            "-a.example",
            "a..example",
            "",
            None,
        ),
    ],
    "name": [
        *(
            "Acme Tools",
            "acme tools",
            "TOOLS ACME Ltd.",
            "Acme Tools ",
            " Acme Tools",
            "Acme  Tools",
            "Acme Tool",
        ),
        *(
            "Acme Tools SARL",
            "Acme\xa0Tools",
            "A & B",
            "A and B",
            "Ltd",
            "東京",
            "大阪府",
            "Café 🙂",
            "Cafe\u0301",
        ),
        *("Café", 'The "Best", Inc', "Beta; Co", "beta", "Beta Oy", *_BLANKS),
    ],
    "category": [
        *(
            "Bar",
            "bar",
            " BAR\t",
            "Shop",
            "Café",
            "CAFÉ",
            "Bar|bar",
            "Bar|Shop",
            "Shop|Bar|Shop",
            "|",
            " | ",
        ),
        *("Café| shop |Bar|BAR|café", "Inn||", *_BLANKS),
    ],
    "phone": [
        *(
            "+280 555 0101",
            "2805550101",
            "0555 0101",
            "00280-555-0101",
            "+2805550101",
            "00",
            "0",
            "n/a",
            "５５５",
        ),
        *(f"+281 555 02{i:02}" for i in range(30)),
        *("2.80123E+11", "007", " -1.5 ", "1e999", "NaN", "1d", *_BLANKS),
    ],
    "country": [
        "northland",
        "Northland ",
        "NORTHLAND",
        "süden",
        "SÜDEN",
        "nowhere",
        "xa",
        *_BLANKS,
    ],
    "region": ["hills", "Hills", " hills", "coast", "île", *_BLANKS],
    "city": ["Port Ash", "port ash ", "Elm", *_BLANKS],
    "zip_code": ["00123", "00 123", "a1k 2r3", "A1K2R3", "-", *_BLANKS],
    "address": [
        "1 Mill St, 00123 Elm",
        " 1 mill st, 00123 elm",
        "2 Mill St",
        "01 Oak Rd",
        "Oak Rd",
        *_BLANKS,
    ],
    "description": ["Two\nlines", 'Say "hello", twice\n\n', "plain", *_BLANKS],
}
_COLUMN_TO_POOL = {
    "root_domain": "domain",
    "legal_name": "name",
    "site_name": "name",
    "categories": "category",
    "s_category": "category",
    "raw_phone": "phone",
    "country_name": "country",
    "main_country": "country",
    "region_name": "region",
    "main_region": "region",
    "main_city": "city",
    "raw_address": "address",
}
# Hot keys that simulate data skew, each in a different combination of sources.
_HOT_DOMAINS = {
    "social": ["firm0.example"] * 3 + ["firm7.example"],
    "listing": ["firm0.example", "firm8.example"],
    "website": ["firm0.example"] + ["firm7.example"] * 3,
}


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table, covering nulls, blanks, duplicates, hot keys, ties, replays and malformed files."""
    rng = random.Random(seed)

    def sample_value(column: str) -> str | None:
        return rng.choice(
            _VALUE_POOLS.get(_COLUMN_TO_POOL.get(column, column), [None, "x"])
        )

    def generate_records(source: Source, count: int) -> list[dict]:
        rows = [
            {column: sample_value(column) for column in source.columns}
            for _ in range(count)
        ]
        for row in rows[::4]:
            row[source.domain] = rng.choice(_HOT_DOMAINS[source.name])
        return rows

    def with_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 10)
        return rng.sample(rows, len(rows))

    def generate_change_feed(source: Source) -> list[dict]:
        change_types = ["upsert", "upsert", "insert", "delete"]
        delays = [0, 1, 1.01, -2, 200]
        return [
            make_message(
                update_id,
                24 * rng.randrange(9),
                rng.choice(change_types),
                rng.choice(delays),
                **record,
            )
            for update_id, record in enumerate(generate_records(source, 130))
        ]

    def generate_csv_contents(source: Source) -> list[str]:
        columns = list(source.columns)
        valid_csv = to_csv_text(source, generate_records(source, 25))
        return [
            valid_csv,
            valid_csv,
            to_csv_text(source, generate_records(source, 10), line_end="\r\n")
            + "\r\n\r\nshort",
            to_csv_text(
                source,
                generate_records(source, 10),
                ["extra", *map(str.upper, columns[::-1]), "extra"],
            ),
            to_csv_text(source, generate_records(source, 3))
            + "\n"
            + source.separator * 40,
            to_csv_text(source, [], [f'"{column}"' for column in columns]),
            to_csv_text(source, generate_records(source, 3), columns[1:]),
            to_csv_text(source, generate_records(source, 3), columns + columns[:1]),
            valid_csv.replace(source.separator, "\t"),
            "\n" + valid_csv,
            "",
        ]

    contents = [
        (source.name, content)
        for source in SOURCES
        for content in generate_csv_contents(source)
    ] + [("other", "a,b\n1,2")]
    same_name_regions = [
        {"region_code": code, "region_name": "hills"} for code in (None, "hb", "ha")
    ]
    return {
        **{
            source.name: with_duplicates(generate_records(source, 110))
            for source in SOURCES
        },
        **{
            f"{source.name}_updates": with_duplicates(generate_change_feed(source))
            for source in SOURCES
        },
        "export_files": [
            make_delivery(file_id, *file) for file_id, file in enumerate(contents)
        ],
        "pair_reviews": [
            {
                "review_id": review_id,
                "same_place": rng.choice([True, False, None]),
                "holdout": review_id % 4 == 0,
            }
            | {
                column: sample_value(column.partition("_")[2])
                for column in _PAIR_COLUMNS
            }
            for review_id in range(120)
        ],
        "domain_reviews": [
            {
                "domain": f"firm{n}.example",
                "kind": rng.choice(["chain", "platform", "other"]),
                "holdout": n % 4 == 0,
            }
            for n in range(60)
        ],
        "row_reviews": [
            {
                "review_id": review_id,
                "same_place": rng.choice([True, False, None]),
                "holdout": review_id % 2 == 0,
            }
            | {column: sample_value(column[2:]) for column in _ROW_COLUMNS}
            | {f"{side}_source": rng.choice(SOURCES).name for side in "ab"}
            for review_id in range(400)
        ],
        "countries": [
            {
                "country_code": "007",
                "country_name": "northland",
                "dial_code": "280",
                "regions": [*same_name_regions, None],
            },
            {
                "country_code": "x/b",
                "country_name": "süden",
                "dial_code": "281",
                "regions": None,
            },
            {
                "country_code": "xc",
                "country_name": "Nowhere",
                "dial_code": "282",
                "regions": [],
            },
        ],
        "legal_forms": [
            {"word": "sarl", "lang": "fr"},
            {"word": "大阪府", "lang": None},
        ],
    }
