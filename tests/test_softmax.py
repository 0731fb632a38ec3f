"""Tests that softmax regression matches Spark ML and converges in few iterations regardless of data volume."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from ledgerlight.learning.payment_models import _buckets, _hash_features, _ridge_params
from ledgerlight.learning.softmax import fit_softmax, predict_class
from tests.support import create_df, rows_of

TERMS = (("form",), ("band",), ("form", "band"))


def create_training_examples(spark, scale: int):
    """Create imbalanced training data with class counts that differ by orders of magnitude."""
    rng = np.random.default_rng(1)
    rows = [
        (form, band, label, count)
        for form, band, label in np.ndindex(3, 6, 5)
        if (count := int(scale * rng.lognormal(0, 2) / 4**label))
    ]
    return create_df(
        spark, "form long, band long, label long, count long", rows
    ).coalesce(1)


def fit_model(train_df, tolerance: float):
    return fit_softmax(
        train_df.select(_buckets(TERMS, 64), "label", "count"), 64, 1, tolerance, 5_000
    )


def test_coefficients_match_spark_ml(spark):
    train_df = create_training_examples(spark, 10)
    payment_count = sum(count for (count,) in rows_of(train_df, "count"))
    estimator = LogisticRegression(
        family="multinomial", tol=1e-9, maxIter=500, **_ridge_params(payment_count, 1)
    )
    reference_model = estimator.fit(_hash_features(train_df, TERMS, bits=6))
    weights = fit_model(train_df, 1e-9).weights
    assert weights[:, :-1] == pytest.approx(
        reference_model.coefficientMatrix.toArray(), abs=0.01
    )
    assert weights[:, -1] - weights[:, -1].mean() == pytest.approx(
        reference_model.interceptVector.toArray(), abs=0.01
    )


@pytest.mark.parametrize("scale", [1_000, 1_000_000])
def test_converges_in_few_iterations_with_large_payment_counts(spark, scale):
    assert fit_model(create_training_examples(spark, scale), 1e-6).iterations < 50


def test_predict_class_accounts_for_duplicate_buckets_and_intercept(spark):
    features_df = create_df(
        spark, "id long, buckets array<int>", [(1, [0, 0]), (2, [0, 1]), (3, [1, 1])]
    )
    weights = np.array([[1.0, 0.0, 0.0], [0.0, 0.0, 1.5]])
    assert rows_of(predict_class(features_df, weights, ["a", "b"], "name")) == [
        (1, "a"),
        (2, "b"),
        (3, "b"),
    ]
