import sys
from datetime import date

import pytest

from hireloom.errors import InputError
from hireloom.operators import staging
from tests.helpers import to_sorted_tuples
from tests.odd_tables import to_arrow_table

WHITESPACE_CHARS = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]

EXPECTED_DATES = {
    "": ("blank", None),
    "PostedJust posted": ("today", date(2022, 11, 20)),
    "Active today, posted 5 days ago": ("today", date(2022, 11, 20)),
    "30+ days ago": ("days", date(2022, 10, 21)),
    "Starts in 3 days": ("days", date(2022, 11, 17)),
    "2 weeks 3 days 9 days": ("days", date(2022, 11, 17)),
    "000000000000000000001day": ("days", date(2022, 11, 19)),
    "738478 days": ("days", date.min),
    "738479 days": ("days", None),
    "99999999999999999999999 days": ("days", None),
    "3 ++ days": ("unparsed", None),
    "٣ days": ("unparsed", None),
    "2022-1-3": ("calendar", date(2022, 1, 3)),
    "2022-11-03 23:59:59": ("calendar", date(2022, 11, 3)),
    "02/29/2020": ("calendar", date(2020, 2, 29)),
    "NOVEMBER 03, 2022": ("calendar", date(2022, 11, 3)),
    "june 3, 2022": ("calendar", date(2022, 6, 3)),
    "16-nov-2022": ("calendar", date(2022, 11, 16)),
    "2022-02-30": ("unparsed", None),
    "Feb 29, 2022": ("unparsed", None),
    "13/1/2022": ("unparsed", None),
    "0000-01-01": ("unparsed", None),
    "2022-11-03 25:00:00": ("unparsed", None),
    "2022-11-03 or later": ("unparsed", None),
    "2022": ("unparsed", None),
    "Yesterday": ("unparsed", None),
}

EXPECTED_ROLES = {
    "Data Analyst / Data Engineer": "data_engineer",
    "Big Data Engineering Lead": "data_engineer",
    "BI Business Analyst": "data_analyst",
    "Machine Learning Data Scientist": "data_scientist",
    "Data Science and Machine Learning Manager": "ml_engineer",
    "Abu Dhabi Manager": "bi",
    "Analyst, Power BI": "other",
    "": "other",
}


def raw(spark, *records):
    return spark.createDataFrame(to_arrow_table("raw_job_postings", records))


def test_snapshot_date_and_rules_are_configurable(spark):
    raw_df = raw(spark, {"row_no": 1, "title": "Head Chef", "date_text": "2 days ago"})
    staged_df = staging.stage_postings(
        raw_df, date(2024, 3, 1), rules={"cook": ["Chef"]}
    )
    assert staged_df.select("posted_date", "role_family").collect() == [
        (date(2024, 2, 28), "cook")
    ]


def test_deduplication_keeps_first_record_including_empty_fields(spark):
    raw_df = raw(
        spark,
        {
            "row_no": 9,
            "title": "A  b",
            "rating": 4.0,
            "salary": "$1",
            "descriptions": "later",
        },
        {
            "row_no": 2,
            "title": " A\tb",
            "rating": float("nan"),
            "description": "teaser",
        },
        {"row_no": 5, "title": "a b"},
    )
    staged_df = staging.stage_postings(raw_df.repartition(3))
    assert to_sorted_tuples(
        staged_df.select("title", "rating", "salary_raw", "description_full")
    ) == [
        ("A b", None, "", ""),
        ("a b", None, "", ""),
    ]


def test_records_with_blank_keys_deduplicate_to_one_posting(spark):
    staged_df = staging.stage_postings(
        raw(spark, {"row_no": 1}, {"row_no": 2, "links": " "})
    )
    assert [row.job_id for row in staged_df.collect()] == ["45ca31c3315a5978"]


def test_deduplication_without_row_no_is_order_independent(spark):
    records = [
        {"title": "A", "salary": pay, "descriptions": pay} for pay in ("$3", "$1", "$2")
    ]
    for ordered_records in (records, records[::-1]):
        staged_df = staging.stage_postings(raw(spark, *ordered_records).drop("row_no"))
        assert staged_df.select("salary_raw", "description_full").collect() == [
            ("$1", "$1")
        ]


def test_error_lists_all_missing_columns(spark):
    with pytest.raises(InputError, match="links, rating"):
        staging.stage_postings(raw(spark).drop("rating", "links"))
