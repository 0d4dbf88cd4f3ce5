"""Test CSV loading against Python's csv reader. The malformed files here are synthetic."""

import random

import pytest

from hireloom.errors import InputError
from hireloom.queries import warehouse
from hireloom.sources.exports import read_exports
from hireloom.sources.sheets import read_labels
from tests import odd_tables


def test_large_field_with_quotes_is_not_truncated(spark, tmp_path):
    text = 'a "quoted",\nword ' * 50_000
    (tmp_path / "one [odd] name%20é.csv").write_text(
        odd_tables.to_csv_export([{"descriptions": text}])
    )
    (row,) = read_exports(
        spark, str(tmp_path / "one [odd] name%20é.csv")
    ).rows.collect()
    assert (row.file_id, row.descriptions) == (None, text)


def test_only_finite_decimals_are_parsed_as_ratings(spark, tmp_path):
    expected_ratings = {"4": 4.0, "3.9": 3.9, "-.5": -0.5}
    expected_ratings |= dict.fromkeys(
        ["3,9", "4d", "inf", "Infinity", "1e999", "0x1p2", "four"]
    )
    (tmp_path / "a_1.csv").write_text(
        odd_tables.to_csv_export([{"rating": text} for text in expected_ratings])
    )
    rows = read_exports(spark, str(tmp_path)).rows.orderBy("record_no").collect()
    assert [row.rating for row in rows] == list(expected_ratings.values())


def test_missing_path_is_reported_in_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_exports(spark, str(tmp_path / "nowhere"))


def test_label_sheet_requires_only_id_and_label_columns(spark, tmp_path):
    path = tmp_path / "sheet.csv"
    path.write_text("role_family_label,notes,posting_id\nbi,,1234567890123e45\n")
    assert read_labels(spark, str(path)).collect() == [
        ("1234567890123e45", None, None, None, "bi")
    ]
    path.write_text("posting_id,label\n1,bi\n")
    with pytest.raises(InputError, match="missing_columns role_family_label"):
        read_labels(spark, str(path))
