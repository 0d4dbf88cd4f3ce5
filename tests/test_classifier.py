import random

import pytest

from hireloom.errors import InputError
from hireloom.ml import features, regression
from hireloom.plans import classification
from hireloom.plans.warehouse import stage_postings
from hireloom.sources.sheets import LABEL_COLUMN

STOP_WORDS = ["the"]
UNSEEN_TEXTS = ["", "nothing known here", "WORD1   word2", "word1 the word2"]


def make_training_rows(num_classes):
    rng = random.Random(num_classes)
    labels = rng.choices(range(num_classes), weights=range(1, num_classes + 1), k=80)
    texts = (
        " the ".join(f"word{3 * k + rng.randrange(8)}" for _ in range(6))
        for k in labels
    )
    rows = [
        (t, f"class{k}", rng.choice([1, 1, 2]))
        for t, k in zip(texts, labels, strict=True)
    ]
    return [*rows, ("", "class0", 1), (rows[0][0], "class1", 50)]


CASES = {
    "two classes": make_training_rows(2),
    "four classes": make_training_rows(4),
    "classes with equal texts": [
        ("aa bb", "x", 2),
        ("aa bb", "y", 2),
        ("cc dd", "z", 3),
    ],
}


def test_training_requires_two_classes_and_a_vocabulary(spark):
    postings_df = spark.range(10).selectExpr(
        "string(id) AS job_id",
        "'' AS title",
        "'' AS location",
        "'same' AS description_full",
    )
    for label_expr, message in (
        ("'bi'", "two classes"),
        ("CAST(job_id % 2 AS STRING)", "vocabulary"),
    ):
        labels_df = postings_df.selectExpr(
            "job_id AS posting_id", f"{label_expr} AS {LABEL_COLUMN}"
        )
        with pytest.raises(InputError, match=message):
            classification.fit_role_classifier(postings_df, labels_df, STOP_WORDS)
