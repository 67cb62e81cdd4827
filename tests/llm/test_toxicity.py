"""Test that the ordinal model recovers known parameters and grades held-out texts. All insults are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from shoptrail.llm.tables import read_corpus_table
from shoptrail.llm.toxicity import (
    fit_cumulative_link,
    fit_severity_model,
    grade_toxicity,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)

GRADE_SCHEMA = "doc_id bigint, grade int"
INSULTS = [[""], ["numpty", "Dolt"], ["blaggard", "VARLET"]]


def generate_graded_text(doc_id):
    return f"{generate_text(doc_id, 40)} {random.Random(doc_id).choice(INSULTS[doc_id % 3])}! {generate_text(-doc_id, 20)}"


def test_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([0.0, 1.0, 3.0])
    thresholds = np.array([0.5, 2.0, 4.0])
    features = rng.random((20_000, 3)) < 0.4
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted = fit_cumulative_link(*np.nonzero(features), levels, 3, 0.0)
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.1)


def test_predicts_grades_for_held_out_and_edge_case_texts(strained):
    docs = table(
        strained,
        [
            *((doc_id, generate_graded_text(doc_id)) for doc_id in range(300)),
            *EDGE_CASE_TEXTS,
        ],
    )
    grades = [
        *((doc_id, doc_id % 3) for doc_id in range(300)),
        (1, 0),
        (None, 2),
        (905, None),
        (901, 0),
        (7_000, 1),
    ]
    model = fit_severity_model(
        with_conflicting_columns(docs),
        table(strained, grades, GRADE_SCHEMA),
        max_labelled=250,
    )
    held_out = [(doc_id, generate_graded_text(doc_id)) for doc_id in range(300, 360)]
    long_toxic_doc = (2, f"{generate_text(5, 200_000)} varlet")
    graded = grade_toxicity(
        with_conflicting_columns(
            table(strained, [*held_out, long_toxic_doc, *EDGE_CASE_TEXTS])
        ),
        model,
    )
    expected = [(n, n % 3, n % 3 > 0) for n, _ in [*held_out, long_toxic_doc]] + [
        (n, 0, False) for n, _ in EDGE_CASE_TEXTS
    ]
    assert_rows_equal(graded.select("doc_id", "grade", "toxic"), expected)
    assert graded.filter(F.abs(col("expected_severity") - col("grade")) > 0.2).isEmpty()


def test_binary_labels_are_refined_into_grades(spark, large_corpus):
    docs = read_corpus_table(spark, large_corpus, "documents")
    labels = read_corpus_table(spark, large_corpus, "labels").select(
        "doc_id", col("toxic").alias("label")
    )
    model = fit_severity_model(
        docs, labels.filter("doc_id % 4 > 0").toDF("doc_id", "grade"), top_grade_tiers=3
    )
    held_out = grade_toxicity(
        docs.join(labels.filter("doc_id % 4 = 0"), "doc_id"), model
    )
    toxic_rate_by_label = dict(
        held_out.groupBy("label").agg(avg(col("toxic").cast("int"))).collect()
    )
    assert model.grades.tolist() == [0, 1, 2, 3]
    assert toxic_rate_by_label[1] > 0.85 and toxic_rate_by_label[0] < 0.02


@pytest.mark.parametrize(
    ("grades", "grade"),
    [([], 0), ([(1, 0)], 0), ([(1, 2)], 2), ([(1, 0), (2, 0), (3, 1)], 0)],
)
def test_uninformative_labels_produce_constant_predictions(spark, grades, grade):
    docs = table(spark, [(1, "a"), (2, "b"), (3, None)])
    model = fit_severity_model(
        docs, table(spark, grades, GRADE_SCHEMA), top_grade_tiers=3
    )
    assert_rows_equal(
        grade_toxicity(docs, model).select("grade", "toxic"), [(grade, grade > 0)] * 3
    )
    assert grade_toxicity(table(spark, []), model).isEmpty()
