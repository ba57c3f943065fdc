"""Tests for the ordinal regression quality model. The low-quality texts and toxic words are synthetic."""

import random

import numpy as np
import pytest

from fundtide.llm.arrays import RaggedArray
from fundtide.llm.ordinal import fit_cumulative_link
from fundtide.llm.quality import QualityModel
from fundtide.sources.tables import create_small_dataframe
from tests.comparing import collect_sorted_rows, values
from tests.llm import making

GRADES = (1, 3, 4)


def generate_graded_text(rng: random.Random, grade: int) -> str:
    words = making.generate_words(rng, rng.randrange(30, 300))
    if grade == 1:
        words = rng.choice(
            [
                [f"{word.upper()}!!" for word in words],
                [f"{word} |" for word in words],
                words[:2] * 40,
            ]
        )
    if grade == 3:
        words += rng.sample(["grump", "Snark,", "oaf", "twit."], 3)
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(10)
    return making.create_documents_df(
        spark,
        [
            (doc_id, generate_graded_text(rng, GRADES[doc_id % 3]))
            for doc_id in range(900)
        ],
    )


@pytest.fixture(scope="module")
def ratings(spark):
    rows = [(doc_id, GRADES[doc_id % 3]) for doc_id in range(600)]
    return create_small_dataframe(
        spark,
        [*rows, *rows[:50], (1, None), (None, 1), (5000, 9)],
        "doc_id long, grade int",
    )


@pytest.fixture(scope="module")
def model(corpus, ratings):
    return QualityModel.fit(corpus, ratings)


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    feature_values = rng.normal(size=(20_000, 3))
    levels = np.searchsorted(
        [-1.0, 0.5, 2.5],
        feature_values @ [1.5, -0.7, 0] + rng.logistic(size=len(feature_values)),
    )
    feature_indices = RaggedArray.of_lists([[0, 1, 2]] * len(feature_values), np.int32)
    weights, thresholds = fit_cumulative_link(
        feature_indices, feature_values.ravel(), levels, penalty=0.1
    )
    assert [*weights, *thresholds] == pytest.approx(
        [1.5, -0.7, 0, -1.0, 0.5, 2.5], abs=0.07
    )


def test_predicts_grades_of_held_out_documents(model, corpus):
    rows = model.score(corpus.where("doc_id >= 600"), min_grade=4).collect()
    assert (
        model.grades.tolist() == list(GRADES)
        and model.thresholds[0] < model.thresholds[1]
    )
    assert (
        np.mean(
            [abs(row.expected_grade - GRADES[row.doc_id % 3]) < 0.5 for row in rows]
        )
        > 0.97
    )
    assert np.mean([row.kept == (GRADES[row.doc_id % 3] == 4) for row in rows]) > 0.99


def test_tail_probabilities_are_non_increasing_and_sum_to_expected_grade(spark, model):
    documents_df = making.create_documents_df(
        spark,
        enumerate(
            [*making.EDGE_CASE_TEXTS, making.generate_text(), making.generate_text()]
        ),
    )
    tail_probs = np.array(
        [
            values(model.score(documents_df, grade), "tail_probability", "doc_id")
            for grade in range(1, 6)
        ]
    )
    assert (
        (tail_probs[0] == 1).all()
        and (np.diff(tail_probs, axis=0) <= 0).all()
        and (tail_probs[-1] == 0).all()
    )
    assert values(
        model.score(documents_df, 4), "expected_grade", "doc_id"
    ) == pytest.approx(tail_probs.sum(axis=0))
    assert (tail_probs[:, 0] == tail_probs[:, 2]).all() and (
        tail_probs[:, -1] == tail_probs[:, -2]
    ).all()


def test_toxic_words_at_end_of_long_text_lower_score(model):
    text = making.generate_text(5000)
    clean_score, toxic_score = model.reach_probabilities(
        making.to_string_array([text, f"{text} grump oaf twit"])
    )[:, 2]
    assert toxic_score < 0.5 < clean_score


def test_unseen_inflections_are_scored_by_stem(model):
    text = " ".join(making.generate_words(random.Random(4), 100))
    clean_score, toxic_score = model.reach_probabilities(
        making.to_string_array([text, f"{text} grumpiest Snarkily"])
    )[:, 2]
    assert toxic_score / (1 - toxic_score) < clean_score / (1 - clean_score) / 10


def test_select_filters_rows_and_preserves_columns(model, corpus):
    selected_df = model.select(corpus, min_grade=4)
    assert selected_df.columns == corpus.columns and collect_sorted_rows(
        selected_df.select("kept").distinct()
    ) == [("extra",)]
    assert selected_df.count() == model.score(corpus, 4).where("kept").count()


def test_sampled_fit_is_independent_of_partitioning_and_round_trips_through_save(
    spark, corpus, ratings, tmp_path
):
    baseline = QualityModel.fit(corpus, ratings, max_examples=200)
    QualityModel.fit(
        corpus.union(corpus).repartition(5), ratings, max_examples=200
    ).save(spark, f"{tmp_path}/model")
    restored = QualityModel.load(spark, f"{tmp_path}/model")
    assert (baseline.weights == restored.weights).all() and (
        baseline.thresholds == restored.thresholds
    ).all()


def test_model_handles_single_grade_and_empty_input(corpus, ratings):
    def collect_distinct_scores(model: QualityModel) -> list[tuple]:
        return collect_sorted_rows(
            model.score(corpus, 4)
            .select("expected_grade", "tail_probability", "kept")
            .distinct()
        )

    assert collect_distinct_scores(
        QualityModel.fit(corpus, ratings.where("grade = 3"))
    ) == [(3.0, 0.0, False)]
    empty_model = QualityModel.fit(corpus.limit(0), ratings)
    assert collect_distinct_scores(empty_model) == [(None, None, True)]
    assert empty_model.select(corpus.limit(0), 4).collect() == []
