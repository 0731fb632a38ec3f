"""Queries that train and apply the models on a data directory. All returned predictions are out-of-sample."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.functions.money import money_as_double
from ledgerlight.learning import (
    anomalies,
    forecast,
    payment_models,
    segments,
    specialties,
)
from ledgerlight.learning.features import build_payment_features
from ledgerlight.model.facts import feed_payments
from ledgerlight.sources.dataset import read_table
from ledgerlight.staging.records import stage, staged_feed

# Models are trained on the first three quarters of the current program year and applied to the rest.
TRAINING_CUTOFF = date(2025, 10, 1)


def nature_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a payment's nature from its other fields, to impute missing values and detect miscoded records."""
    return payment_models.predict_natures(
        build_payment_features(staged_feed(spark, data_dir)), TRAINING_CUTOFF
    )


def expected_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recent payment's expected amount and how far the actual amount deviates from it."""
    features_df = build_payment_features(staged_feed(spark, data_dir))
    return money_as_double(
        payment_models.expected_amounts(features_df, TRAINING_CUTOFF)
    )


def dispute_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent payment's dispute probability, to prioritise reviews."""
    return payment_models.dispute_risks(
        build_payment_features(staged_feed(spark, data_dir)), TRAINING_CUTOFF
    )


def specialty_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each clinician's specialty field from payers and products, to fill in missing values for reporting."""
    return specialties.impute_fields(staged_feed(spark, data_dir))


def recipient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster recipients by payment amounts, payment count and number of paying manufacturers."""
    return money_as_double(segments.segment_recipients(feed_payments(spark, data_dir)))


def relationship_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recipient's most likely new payers from prior program years, and add the actual outcomes."""
    predictions_df = forecast.forecast_new_payers(
        build_payment_features(stage(read_table(spark, data_dir, "prior_feed")))
    )
    return forecast.with_outcomes(predictions_df, feed_payments(spark, data_dir))


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payments by how anomalous their combination of amount, nature, product, payer and recipient is."""
    return money_as_double(
        anomalies.score_anomalies(build_payment_features(staged_feed(spark, data_dir)))
    )
