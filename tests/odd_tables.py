"""Small synthetic input tables that cover edge cases.

The data is skewed: a third of the raw records are duplicates of one posting, a third of the scrapes
belong to one listing, and a third of the rows in each label sheet share one id.
"""

import csv
import hashlib
import io
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from hireloom.sources.exports import EXPORT_COLUMNS
from hireloom.sources.sheets import SHEET_COLUMNS

_TEXT = pa.string()
_NUMBER = pa.int64()
_INSTANT = pa.timestamp("us", "UTC")
_POSTING_FIELDS = [
    (name, pa.float64() if name == "rating" else _TEXT)
    for name in EXPORT_COLUMNS.values()
]
_SHEET_FIELDS = [(name, _TEXT) for name in SHEET_COLUMNS]
_TAXONOMY_FIELDS = [("category", _TEXT), ("skills", pa.list_(_TEXT))]
SCHEMAS = {
    "raw_job_postings": [("row_no", _NUMBER), *_POSTING_FIELDS],
    "posting_scrapes": [
        ("scrape_id", _NUMBER),
        ("scraped_at", _INSTANT),
        ("received_at", _INSTANT),
        *_POSTING_FIELDS,
    ],
    "posting_files": [("file_id", _NUMBER), ("file_name", _TEXT), ("content", _TEXT)],
    "reviewed_labels": _SHEET_FIELDS,
    "draft_labels": _SHEET_FIELDS,
    "skill_taxonomy": _TAXONOMY_FIELDS,
    "revised_taxonomy": _TAXONOMY_FIELDS,
    "saved_filters": [
        ("filter_id", _NUMBER),
        ("role_choice", _TEXT),
        ("location_text", _TEXT),
        ("start_date", pa.date32()),
        ("end_date", pa.date32()),
        ("top_n", pa.int32()),
        ("chosen_skill", _TEXT),
    ],
    "stop_words": [("word", _TEXT)],
}

_BLANK_VALUES = [None, "", " \xa0\n"]
_SAMPLE_VALUES = {
    "title": (
        "Data Engineer;data  ENGINEER\x1f;Business Analyst;Data Scientist, Machine Learning;"
        "Lumo BI Developer;Analyst, Lumo;Café Manager;Café Manager;数据 😀;a|b;Cook;COOK"
    ),
    "company": 'Acme;ACME; Acme\t;Brio "North", Inc.;Zeta\\Labs;～ Wide;😀 Emoji',
    "location": (
        "Remote;remote;Hybrid remote in Ost, QL 001;Remote in Ürb, ZV;+1 locationSt. Ives (Old);Ost"
    ),
    "date_text": (
        "Today;PostedJust posted;30+ days ago;3 + Days;1 day ago;Open 2-4 days;738478 days ago;"
        "738479 days ago;99999999999 days ago;2022-11-3;2022-11-03 09:30:00;2022-02-30;11/3/2022;"
        "May 3, 2022;3-NOV-2022;1582-10-10;Yesterday"
    ),
    "salary": (
        "$55 - $65 an hour;From $90,000 a YEAR;$98.5K - $125k a year;$0 a day;$900 per project;"
        "€50 a week;$1,2,3. a month;$5 a year.;year"
    ),
    "description": 'Short teaser;N/A;"zql"',
}
_PHRASES = (
    "ZQL;MyZQL;zql  server;V++;V&V;vélo;Lumo\nBI;BI;.vexa;app.vexa;etl/9;névé db;++;the;and the;"
    "glint_x;Glint;newtool;a;build pipelines;x² ½;数据;\\E$;Ostra,"
).split(";")
_LABELS = (
    "other; other\n;Other;data_engineer;ml_engineer;bi;Data Scientist;data_scientist;N/A;"
    " Full-Stack Engineer;data  analyst"
).split(";")


def _generate_posting(rng):
    record = {
        name: rng.choice(values.split(";") + _BLANK_VALUES)
        for name, values in _SAMPLE_VALUES.items()
    }
    text = " ".join(rng.choices(_PHRASES, k=rng.randrange(14)))
    return record | {
        "rating": rng.choice([None, float("nan"), 1.0, 3.5, 5.0]),
        "links": rng.choice(
            [f"https://example.test/{n}" for n in range(60)] + _BLANK_VALUES
        ),
        "descriptions": rng.choice([text] * 12 + _BLANK_VALUES),
    }


def _scrapes(rng):
    start = datetime(2022, 11, 21, tzinfo=UTC)
    microsecond = timedelta(microseconds=1)
    hot_key_records = [
        _generate_posting(rng) | {"links": "https://example.test/busy"}
        for _ in range(2)
    ]
    scrapes = []
    for scrape_id in rng.sample(range(1000), 240):
        record = (
            rng.choice(hot_key_records)
            if rng.random() < 1 / 3
            else _generate_posting(rng)
        )
        day_offset = rng.choice([0, 1, 2, 7, 14, 15, 23, 30, 44])
        scraped_at = (
            start
            + timedelta(days=day_offset)
            + rng.choice([-microsecond, 0 * microsecond, microsecond])
        )
        delay = rng.choice(
            [
                microsecond,
                microsecond,
                timedelta(hours=48),
                timedelta(hours=48) + microsecond,
            ]
        )
        delay += rng.choice([timedelta(0)] * 9 + [timedelta(days=40)])
        scrapes.append(
            record
            | {
                "scrape_id": scrape_id,
                "scraped_at": scraped_at,
                "received_at": scraped_at + delay,
            }
        )
    return scrapes + rng.choices(scrapes, k=30)


def _sheet(rng, ids):
    edge_case_ids = [None, "", "1234567890123e45", "007", ids[0].upper(), f" {ids[1]}"]
    sampled_ids = rng.choices(ids, k=90) + [ids[2]] * 50 + edge_case_ids * 2
    text_values = [
        'say "hi",\r\nthen\\',
        " padded ",
        "\r",
        "#1",
        "\ufeffmark",
        "nan",
        '"',
        *_BLANK_VALUES,
    ]
    rows = [
        (i, *rng.choices(text_values, k=3), rng.choice(_LABELS + _BLANK_VALUES))
        for i in sampled_ids
    ]
    return [*rows, (None,) * 5, (None,) * 5]


def to_csv_export(records, header=tuple(EXPORT_COLUMNS), line_terminator="\n"):
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_terminator)
    writer.writerow(header)
    columns = [EXPORT_COLUMNS.get(name) for name in header]
    writer.writerows([record.get(column) for column in columns] for record in records)
    return buffer.getvalue()


def _make_export_files(records):
    contents = [
        to_csv_export(records[:40]),
        "\ufeff"
        + to_csv_export(
            records[30:60], ("", *reversed(EXPORT_COLUMNS), "Page"), "\r\n"
        ),
        to_csv_export(records[:40]),
        to_csv_export([]),
        "",
        to_csv_export(records[60:62]) + 'Cut,"off',
        to_csv_export(records[62:64], ("title", "Company")),
        to_csv_export(records[64:66]) + "," * 9,
        "\n" + to_csv_export(records[200:220]) + "\n\nShort,Record",
    ]
    return [
        (index * 5 - 10, "same.csv", content) for index, content in enumerate(contents)
    ]


def to_arrow_table(name, rows):
    schema = pa.schema(SCHEMAS[name])
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write(output_dir, rows_by_table):
    """Write every input table as Parquet; tables missing from ``rows_by_table`` are empty."""
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
