import random
from hashlib import sha256

import pytest

from hireloom.llm import exact_dedup
from hireloom.llm.cuckoo import BUCKET_SLOTS, CuckooFilter
from hireloom.llm.exact_dedup import DigestIndex


def make_digests(numbers):
    return [sha256(str(number).encode()).digest() for number in numbers]


def test_cuckoo_filter_resizes_and_supports_removal_without_false_negatives():
    inserted = make_digests(range(7_500))
    absent = make_digests(range(7_500, 60_000))
    cuckoo = CuckooFilter(bytes(CuckooFilter.holding(inserted)))
    assert len(inserted) / (cuckoo.buckets * BUCKET_SLOTS) > 0.9
    assert all(digest in cuckoo for digest in inserted)
    assert 0 < sum(digest in cuckoo for digest in absent) < 20
    for digest in inserted[::2]:
        cuckoo.remove(digest)
    assert all(digest in cuckoo for digest in inserted[1::2])
    assert sum(digest in cuckoo for digest in inserted[::2]) < 5


def test_index_find_and_delete_ignore_filter_false_positives(spark):
    inserted_df, absent_df = (
        spark.range(*bounds).selectExpr("id AS doc_id", "string(id) AS text")
        for bounds in ((0, 15_000), (15_000, 150_000))
    )
    index = DigestIndex.empty(spark).insert(inserted_df)
    assert index.find(absent_df).filter("group_size > 0").isEmpty()
    assert (
        index.delete(absent_df).find(inserted_df).filter("group_size = 1").count()
        == 15_000
    )
