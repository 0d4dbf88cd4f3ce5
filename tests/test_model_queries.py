"""Test that the model queries, each trained independently, match an exact reference model."""

import numpy as np
import pandas as pd
import pytest

from hireloom.queries import model
from hireloom.queries.catalog import all_queries
from hireloom.sources.sheets import LABEL_COLUMN
from tests.exact_model import ReferenceModel
from tests.helpers import run_sql_to_pandas, submit_queries

LABEL_MAPPING = {"bi": "bi_analyst", "data_scientist": "ml_engineer"}


def rows(df, *columns):
    return sorted(df[list(columns or df.columns)].itertuples(index=False, name=None))


@pytest.fixture(scope="module")
def result(spark, medium_dir):
    query_names = [
        name
        for name, query in all_queries().items()
        if query.__module__ == model.__name__
    ]
    futures = submit_queries(spark, query_names, medium_dir)
    return lambda name: futures[name].result().to_pandas()


@pytest.fixture(scope="module")
def stop_words(medium_dir):
    return set(pd.read_parquet(f"{medium_dir}/stop_words.parquet").word)


@pytest.fixture(scope="module")
def postings(medium_dir):
    return run_sql_to_pandas("postings", medium_dir).set_index("job_id")


@pytest.fixture(scope="module")
def predicted(result, postings):
    return result("predict_roles").join(postings, "posting_id")


@pytest.fixture(scope="module")
def held_out(result):
    return result("train_role_classifier").query("side == 'test'")


@pytest.fixture(scope="module")
def fit(postings, stop_words):
    return lambda train: ReferenceModel(
        postings.text[train.posting_id], train[LABEL_COLUMN], stop_words
    )


@pytest.fixture(scope="module")
def exact(result, fit):
    return fit(result("train_role_classifier").query("side == 'train'"))


def test_training_scores_all_rows_and_beats_majority_baseline(
    result, exact, postings, held_out, medium_dir
):
    scored = result("train_role_classifier")
    expected = run_sql_to_pandas("training_set", medium_dir)
    assert rows(scored, "posting_id", LABEL_COLUMN) == rows(
        expected, "posting_id", LABEL_COLUMN
    )
    assert len(held_out) == -(-len(scored) // 5)
    texts = postings.text[scored.posting_id]
    exact.assert_predicts(texts, scored.pred_label, scored.pred_confidence)
    accuracy = (held_out.pred_label == held_out[LABEL_COLUMN]).mean()
    assert accuracy > 2 * held_out[LABEL_COLUMN].value_counts(normalize=True).max()


def test_every_posting_and_scrape_has_a_prediction(
    result, exact, predicted, postings, medium_dir
):
    scrapes = run_sql_to_pandas("scrapes", medium_dir)
    stream_predictions = result("stream_predict_roles")
    assert sorted(predicted.posting_id) == sorted(postings.index)
    assert rows(stream_predictions.iloc[:, :3]) == rows(
        scrapes, "scrape_id", "job_id", "role_family"
    )
    for scored in (predicted, stream_predictions.merge(scrapes, on="scrape_id")):
        exact.assert_predicts(
            scored.text, scored.pred_role_family, scored.pred_confidence
        )


def test_evaluation_reports_match_test_split(result, held_out):
    confusion_counts = (
        pd.crosstab(held_out[LABEL_COLUMN], held_out.pred_label).stack().reset_index()
    )
    assert rows(result("confusion_matrix").iloc[:, :3]) == rows(confusion_counts)

    is_correct = held_out.pred_label == held_out[LABEL_COLUMN]
    report = result("classification_report").set_index(["kind", "label"])
    assert report.f1["accuracy", ""] == pytest.approx(is_correct.mean())
    recalls = is_correct.groupby(held_out[LABEL_COLUMN]).mean()
    assert report.recall["class"].to_dict() == pytest.approx(recalls.to_dict())

    misclassified = result("misclassified_postings").sort_values("place")
    assert list(misclassified.place) == list(range(1, len(misclassified) + 1))
    assert misclassified.pred_confidence.is_monotonic_decreasing
    columns = ("posting_id", LABEL_COLUMN, "pred_label")
    assert rows(misclassified, *columns) == rows(held_out[~is_correct], *columns)


def test_top_terms_have_the_largest_coefficients(result, exact):
    for label, top_terms in (
        result("top_terms_by_role").sort_values("place").groupby(LABEL_COLUMN)
    ):
        coefficients = exact.coefficients[label]
        np.testing.assert_allclose(
            top_terms.coefficient, coefficients.nlargest(20), atol=1e-4
        )
        np.testing.assert_allclose(
            top_terms.coefficient, coefficients[top_terms.term], atol=1e-4
        )


def test_reports_match_predictions(result, predicted, medium_dir):
    def first_50_group_counts(df, group_col, item_col):
        counts = df.value_counts([group_col, item_col]).reset_index()
        return rows(
            counts.sort_values(
                [group_col, "count", item_col], ascending=[1, 0, 1]
            ).head(50)
        )

    role_col = "pred_role_family"
    mentions = run_sql_to_pandas("extract_skills", medium_dir).join(
        predicted.set_index("posting_id"), "job_id"
    )
    assert rows(result("prediction_distribution")) == sorted(
        predicted[role_col].value_counts().items()
    )
    assert rows(result("role_mix_by_location")) == first_50_group_counts(
        predicted, "location", role_col
    )
    assert rows(result("skill_demand_by_predicted_role")) == first_50_group_counts(
        mentions, role_col, "skill"
    )
    joined = result("postings_with_predictions")
    assert rows(joined, "job_id", "title", role_col) == rows(
        predicted, "posting_id", "title", role_col
    )
    columns = ("job_id", "skill", "category", role_col)
    assert rows(result("predictions_with_skills"), *columns) == rows(mentions, *columns)


def test_agreement_matrix_covers_all_role_pairs(result, predicted, exact):
    agreement = result("rule_model_agreement")
    assert len(agreement) == predicted.role_family.nunique() * len(exact.classes)
    for cell in agreement.itertuples():
        role_rows = predicted[predicted.role_family == cell.role_family]
        confidences = role_rows.pred_confidence[
            role_rows.pred_role_family == cell.pred_role_family
        ]
        assert (cell.postings, cell.role_postings) == (len(confidences), len(role_rows))
        assert cell.mean_confidence == pytest.approx(confidences.mean(), nan_ok=True)
        expected = LABEL_MAPPING.get(cell.role_family, cell.role_family)
        assert cell.agrees == (cell.pred_role_family == expected)


def test_review_queue_contains_lowest_confidence_unlabelled_postings(result, predicted):
    candidates = predicted[
        ~predicted.posting_id.isin(result("train_role_classifier").posting_id)
    ]
    expected = candidates.sort_values(["pred_confidence", "posting_id"]).head(250)
    expected = expected.assign(
        place=range(1, 251), description=expected.description_full
    )
    columns = (
        "place",
        "posting_id",
        "title",
        "location",
        "description",
        "pred_role_family",
    )
    assert rows(result("review_queue"), *columns) == rows(expected, *columns)


def test_cross_validation_returns_out_of_fold_predictions(
    result, fit, postings, medium_dir
):
    scored = result("cross_validate_classifier")
    expected = run_sql_to_pandas("training_set", medium_dir)
    assert rows(scored, "posting_id", LABEL_COLUMN) == rows(
        expected, "posting_id", LABEL_COLUMN
    )
    assert scored.groupby("posting_id").fold.nunique().max() == 1
    for fold, fold_rows in scored.groupby("fold"):
        fold_model = fit(scored[scored.fold != fold])
        texts = postings.text[fold_rows.posting_id]
        fold_model.assert_predicts(
            texts, fold_rows.pred_label, fold_rows.pred_confidence
        )
        probabilities = fold_model.probabilities(texts)
        true_label_probs = [
            probabilities.at[row, label]
            for row, label in enumerate(fold_rows[LABEL_COLUMN])
        ]
        np.testing.assert_allclose(
            fold_rows.label_probability, true_label_probs, rtol=1e-4
        )


def test_workflow_trains_on_sampled_rule_labels(result, fit, postings):
    scored = result("label_train_score").join(postings, "posting_id")
    assert scored.side.value_counts().to_dict() == {
        "unsampled": len(postings) - 250,
        "train": 200,
        "test": 50,
    }
    assert scored.rule_label.equals(scored.role_family.replace(LABEL_MAPPING))
    reference_model = fit(
        scored.query("side == 'train'").rename(columns={"rule_label": LABEL_COLUMN})
    )
    reference_model.assert_predicts(
        scored.text, scored.pred_role_family, scored.pred_confidence
    )
