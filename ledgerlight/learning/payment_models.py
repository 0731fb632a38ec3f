"""Linear models for payment nature, amount and dispute risk, trained on payments before a cutoff date.

Payments with identical features are first aggregated into one weighted example. The fitted model is the same, but
the optimiser iterates over the aggregated examples instead of every payment. Features are hashed, so values not seen
in training need no special handling.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.text import is_in_ignore_case
from ledgerlight.learning.softmax import fit_softmax, predict_class
from ledgerlight.storage.scratch import materialize, create_scratch_dir

log = logging.getLogger(__name__)

# A term is a single feature or a feature interaction with its own coefficients.
Terms = Sequence[tuple[str, ...]]

NATURE_TERMS: Terms = (
    ("form_of_payment",),
    ("recipient_type",),
    ("product_types",),
    ("amount_band",),
    ("fine_amount_band", "form_of_payment"),
    ("even_amount", "form_of_payment"),
    ("amount_band", "form_of_payment", "recipient_type"),
)
AMOUNT_TERMS: Terms = (
    ("nature_of_payment",),
    ("manufacturer_id",),
    ("field",),
    ("product_types",),
    ("nature_of_payment", "form_of_payment", "recipient_type"),
)
DISPUTE_TERMS: Terms = (
    ("amount_band",),
    ("nature_of_payment",),
    ("form_of_payment",),
    ("recipient_type",),
    ("manufacturer_id",),
)

_NATURE_BUCKETS = 1 << 11

# Convergence tolerance on the relative decrease in loss. The iteration limit guards against non-convergence.
_TOLERANCE = 1e-6
MAX_ITERATIONS = 5_000


def predict_natures(traits: DataFrame, cutoff: date) -> DataFrame:
    """Return ``predicted_nature`` for payments on or after the cutoff, or with a null date or nature."""
    feature_cols = _feature_names(NATURE_TERMS)
    is_training = (F.col("payment_date") < cutoff).eqNullSafe(True) & F.col(
        "nature_of_payment"
    ).isNotNull()
    features_df = materialize(
        traits.select(
            "record_id", "nature_of_payment", *feature_cols, is_training.alias("trains")
        )
    )
    train_df, num_payments = _prepare_examples(
        features_df.filter("trains").groupBy("nature_of_payment", *feature_cols).count()
    )
    if not num_payments:
        return features_df.select(
            "record_id", "nature_of_payment", F.lit("").alias("predicted_nature")
        ).limit(0)
    indexer = StringIndexer(
        inputCol="nature_of_payment", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    buckets = _buckets(NATURE_TERMS, _NATURE_BUCKETS)
    labelled_df = indexer.transform(train_df).select(
        buckets, F.col("label").cast("long"), "count"
    )
    fit = fit_softmax(
        labelled_df,
        _NATURE_BUCKETS,
        prior_weight=1,
        tolerance=_TOLERANCE,
        max_iterations=MAX_ITERATIONS,
    )
    _log_convergence("Multinomial regression", fit.iterations)
    inference_df = features_df.filter("NOT trains").select(
        "record_id", "nature_of_payment", buckets
    )
    return predict_class(inference_df, fit.weights, indexer.labels, "predicted_nature")


def expected_amounts(traits: DataFrame, cutoff: date) -> DataFrame:
    """Return ``expected_amount`` and the actual-to-expected ``log_ratio`` for positive payments from the cutoff on."""
    feature_cols = _feature_names(AMOUNT_TERMS)
    positive_df = traits.filter(F.col("payment_amount") > 0)
    features_df = materialize(
        positive_df.select("record_id", "payment_amount", "payment_date", *feature_cols)
    )
    grouped = features_df.filter(F.col("payment_date") < cutoff).groupBy(*feature_cols)
    train_df, num_payments = _prepare_examples(
        grouped.agg(
            F.count("*").alias("count"), F.avg(F.ln("payment_amount")).alias("label")
        )
    )
    inference_df = features_df.filter(F.col("payment_date") >= cutoff)
    if num_payments:
        estimator = LinearRegression(
            solver="l-bfgs", **_ridge_params(num_payments, prior_weight=5)
        )
        predictions_df = _fit(
            estimator, _hash_features(train_df, AMOUNT_TERMS)
        ).transform(_hash_features(inference_df, AMOUNT_TERMS))
    else:
        predictions_df = inference_df.withColumn("prediction", F.lit(0.0)).limit(0)
    return predictions_df.select(
        "record_id",
        "payment_amount",
        F.exp("prediction").alias("expected_amount"),
        (F.ln("payment_amount") - F.col("prediction")).alias("log_ratio"),
    )


def dispute_risks(traits: DataFrame, cutoff: date) -> DataFrame:
    """Return ``disputed`` and the predicted ``risk`` for payments from the cutoff on with a yes/no dispute status."""
    feature_cols = _feature_names(DISPUTE_TERMS)
    labelled_df = traits.filter(is_in_ignore_case("dispute_status", "yes", "no"))
    is_disputed = is_in_ignore_case("dispute_status", "yes").alias("disputed")
    features_df = materialize(
        labelled_df.select("record_id", "payment_date", is_disputed, *feature_cols)
    )
    label = F.col("disputed").cast("double").alias("label")
    train_df, num_payments = _prepare_examples(
        features_df.filter(F.col("payment_date") < cutoff)
        .groupBy(label, *feature_cols)
        .count()
    )
    inference_df = features_df.filter(F.col("payment_date") >= cutoff)
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return inference_df.select(
            "record_id", "disputed", F.lit(min_label or 0.0).alias("risk")
        )
    model = _fit(
        LogisticRegression(**_ridge_params(num_payments, prior_weight=4)),
        _hash_features(train_df, DISPUTE_TERMS),
    )
    predictions_df = model.transform(_hash_features(inference_df, DISPUTE_TERMS))
    return predictions_df.select(
        "record_id", "disputed", vector_to_array(F.col("probability"))[1].alias("risk")
    )


def _feature_names(terms: Terms) -> list[str]:
    return list(dict.fromkeys(name for term in terms for name in term))


def _prepare_examples(counts_df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the weighted examples and return them with the total number of payments they represent."""
    examples_df = materialize(counts_df)
    return examples_df, examples_df.agg(F.sum("count")).first()[0] or 0


def _tokens(terms: Terms) -> list[Column]:
    return [F.xxhash64(F.lit(index), *term) for index, term in enumerate(terms)]


def _buckets(terms: Terms, width: int) -> Column:
    """Return each term's bucket index, matching what ``_hash_features`` assigns with ``width`` features."""
    return F.array(
        *(F.pmod(F.hash(token), F.lit(width)) for token in _tokens(terms))
    ).alias("buckets")


def _hash_features(rows: DataFrame, terms: Terms, bits: int = 15) -> DataFrame:
    hasher = HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << bits)
    return hasher.transform(rows.withColumn("tokens", F.array(*_tokens(terms))))


def _fit(estimator: Estimator, train_df: DataFrame) -> Model:
    """Fit a model, then save and reload it.

    A freshly fitted model captures its SparkSession in every task closure, which Spark may fail to serialize.
    """
    model = estimator.setTol(_TOLERANCE).setMaxIter(MAX_ITERATIONS).fit(train_df)
    _log_convergence(type(estimator).__name__, model.summary.totalIterations)
    path = f"{create_scratch_dir(train_df.sparkSession, 'model')}/fitted"
    model.write().session(train_df.sparkSession).save(path)
    return type(model).read().session(train_df.sparkSession).load(path)


def _log_convergence(estimator_name: str, iterations: int) -> None:
    if iterations < MAX_ITERATIONS:
        log.info("%s converged after %d iterations", estimator_name, iterations)
    else:
        log.warning(
            "%s was stopped after %d iterations, before it converged",
            estimator_name,
            iterations,
        )


def _ridge_params(num_payments: int, prior_weight: float) -> dict:
    """Return parameters for a fixed total L2 penalty, which shrinks rare values' coefficients more than common ones."""
    return {
        "weightCol": "count",
        "regParam": prior_weight / num_payments,
        "standardization": False,
    }
