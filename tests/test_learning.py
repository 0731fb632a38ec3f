"""Test each model's held-out accuracy against a naive baseline, and its behaviour on small and edge-case inputs."""

import math
from datetime import date

import numpy as np
import pytest

from ledgerlight.learning import (
    anomalies,
    forecast,
    payment_models,
    queries,
    segments,
    specialties,
)
from ledgerlight.learning.features import build_payment_features
from ledgerlight.model.facts import payments
from ledgerlight.staging.records import stage
from tests.support import get_data_dir, feed, get_reference_sql_result, rows_of

CUTOFF = date(2025, 10, 1)
EARLY = {"date_of_payment": "1/1/2025"}
LATE = {"date_of_payment": "10/1/2025"}


@pytest.fixture(scope="module")
def folder():
    return get_data_dir("sf0.1")


@pytest.fixture(scope="module")
def exact(folder):
    columns = "source, manufacturer_id, recipient_id, nature_of_payment, payment_amount, payment_date"
    return get_reference_sql_result(folder, "accepted_payments", columns)


@pytest.fixture(scope="module")
def current(exact):
    return exact.query("source == 'current'")


@pytest.fixture
def converges(caplog):
    """Fail the test if model training does not converge."""
    caplog.set_level("INFO", payment_models.__name__)
    yield
    (fit_log,) = (
        record
        for record in caplog.get_records("call")
        if record.name == payment_models.__name__
    )
    assert "converged after" in fit_log.getMessage()


def create_payment_features(spark, *rows):
    return build_payment_features(stage(feed(spark, *rows)))


@pytest.mark.usefixtures("converges")
def test_nature_classifier_beats_majority_class_baseline(spark, folder, current):
    train_labels = current.query("payment_date < '2025-10-01'")[
        "nature_of_payment"
    ].dropna()
    result = queries.nature_classifier(spark, folder).toPandas()
    assert len(result) == len(current) - len(train_labels)
    assert result["predicted_nature"].isin(train_labels).all()
    actual, predicted = result.dropna()[
        ["nature_of_payment", "predicted_nature"]
    ].T.to_numpy()
    assert (actual != predicted).sum() <= 0.6 * (actual != train_labels.mode()[0]).sum()


@pytest.mark.usefixtures("converges")
def test_amount_model_beats_mean_baseline(spark, folder, current):
    log_mean = np.log(
        current.query("payment_date < '2025-10-01' and payment_amount > 0")[
            "payment_amount"
        ]
    ).mean()
    result = queries.expected_amount_model(spark, folder).toPandas()
    assert len(result) == len(
        current.query("payment_date >= '2025-10-01' and payment_amount > 0")
    )
    assert np.allclose(
        result["log_ratio"],
        np.log(result["payment_amount"] / result["expected_amount"]),
    )
    assert np.linalg.norm(result["log_ratio"]) <= 0.65 * np.linalg.norm(
        np.log(result["payment_amount"]) - log_mean
    )


@pytest.mark.usefixtures("converges")
def test_dispute_risk_meets_auc_threshold(spark, folder):
    result = queries.dispute_risk(spark, folder).toPandas()
    disputed_count = result["disputed"].sum()
    undisputed_count = (~result["disputed"]).sum()
    u_statistic = (
        result["risk"].rank()[result["disputed"]].sum()
        - disputed_count * (disputed_count + 1) / 2
    )
    assert result["risk"].between(0, 1).all()
    assert u_statistic / (disputed_count * undisputed_count) >= 0.7


@pytest.mark.parametrize(
    ("model", "label", "values"),
    [
        (payment_models.predict_natures, "nature_of_payment", ["Meal", "Fee"]),
        (payment_models.expected_amounts, "amount", ["10", "9000"]),
        (payment_models.dispute_risks, "dispute_status", ["No", "yes"]),
    ],
)
def test_holdout_labels_do_not_leak_into_training(spark, model, label, values):
    train_rows = [
        {**EARLY, label: value, "form_of_payment": value} for value in values
    ] * 5
    holdout_rows = [
        {**LATE, "id": "seen", "form_of_payment": values[0]},
        {**LATE, "id": "unseen", "manufacturer_id": "new"},
    ]
    first_predictions, second_predictions = (
        [
            row[2]
            for row in rows_of(
                model(
                    create_payment_features(
                        spark,
                        *train_rows[1:],
                        *({**row, label: v} for row in holdout_rows),
                    ),
                    CUTOFF,
                )
            )
        ]
        for v in values
    )
    assert len(first_predictions) == 2 and None not in first_predictions
    assert first_predictions == pytest.approx(second_predictions)


def test_models_without_training_rows(spark):
    features_df = create_payment_features(
        spark, {**LATE, "nature_of_payment": "Meal", "dispute_status": "Yes"}
    )
    assert payment_models.predict_natures(features_df, CUTOFF).collect() == []
    assert payment_models.expected_amounts(features_df, CUTOFF).collect() == []
    assert rows_of(payment_models.dispute_risks(features_df, CUTOFF)) == [
        ("1", True, 0.0)
    ]


def test_models_with_a_single_training_row(spark):
    features_df = create_payment_features(
        spark,
        {**EARLY, "nature_of_payment": "Meal", "amount": "8"},
        {**LATE, "amount": "500"},
        {},
    )
    assert rows_of(payment_models.predict_natures(features_df, CUTOFF)) == [
        ("2", None, "Meal"),
        ("3", None, "Meal"),
    ]
    assert rows_of(
        payment_models.expected_amounts(features_df, CUTOFF), "expected_amount"
    ) == [(pytest.approx(8),)]


def test_specialty_imputation_beats_majority_class_baseline(spark, folder, current):
    result = queries.specialty_imputation(spark, folder).toPandas()
    labelled_pdf = result.dropna(subset="known_field")
    clinician_ids = {
        key for key in current["recipient_id"].dropna() if key.startswith("CR-")
    }
    assert sorted(result["recipient_id"]) == sorted(clinician_ids)
    assert result["predicted_field"].isin(labelled_pdf["known_field"]).all()
    baseline_errors = (
        len(labelled_pdf) - labelled_pdf["known_field"].value_counts().max()
    )
    assert (
        labelled_pdf["known_field"] != labelled_pdf["predicted_field"]
    ).sum() <= 0.25 * baseline_errors


def test_specialty_imputation_excludes_clinicians_own_label(spark):
    clinicians = [
        ("g|Eye", "m"),
        ("g|Skin|x", "m"),
        (None, "other"),
        ("g|Skin", "own"),
        ("g|", "m"),
    ]
    rows = [
        {
            "profile": str(n),
            "covered_recipient_specialty_1": specialty,
            "manufacturer_id": payer,
        }
        for n, (specialty, payer) in enumerate(clinicians)
    ]
    staging_df = stage(feed(spark, *rows, {"teaching_hospital_id": "1"}))
    fields = [row[1:] for row in rows_of(specialties.impute_fields(staging_df))]
    assert fields == [
        ("Eye", "Skin"),
        ("Skin", "Eye"),
        (None, "Skin"),
        ("Skin", "Skin"),
        (None, "Skin"),
    ]


def test_segments_have_low_within_cluster_variance(spark, folder, current):
    result = (
        queries.recipient_segments(spark, folder)
        .toPandas()
        .set_index("recipient_id")
        .sort_index()
    )
    groups = current.groupby("recipient_id")
    expected_features = [
        groups.size(),
        groups["manufacturer_id"].nunique(),
        groups["payment_amount"].agg(["sum", "max"]),
    ]
    assert np.allclose(
        result[list(segments.SEGMENT_FEATURES)], np.column_stack(expected_features)
    )
    log_features = np.log1p(result[list(segments.SEGMENT_FEATURES)])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(result["segment"]).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assignments = result["segment"].to_numpy() - 1
    assert list(centroids.index) == [1, 2, 3, 4, 5, 6]
    assert (squared_distances.argmin(axis=1) == assignments).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(assignments)), assignments].sum()
        <= 0.22 * (scaled_features**2).to_numpy().sum()
    )


def test_recipients_with_identical_features_share_a_segment(spark):
    payments_df = payments(
        stage(
            feed(
                spark,
                {"profile": "a", "amount": "0"},
                {"profile": "b", "amount": "0"},
                {},
            )
        )
    )
    assert rows_of(
        segments.segment_recipients(payments_df), "recipient_id", "segment"
    ) == [("CR-a", 1), ("CR-b", 1)]


def test_forecast_beats_popularity_baseline(spark, folder, exact):
    valid_pdf = exact[
        exact["recipient_id"].notna()
        & ~exact["manufacturer_id"].str.startswith("MISSING-")
    ]
    prior_pdf, current_pdf = (
        valid_pdf[valid_pdf["source"] == source] for source in ("prior", "current")
    )
    prior_payers = (
        prior_pdf.groupby("recipient_id")["manufacturer_id"].agg(set).to_dict()
    )
    current_payers = (
        current_pdf.groupby("recipient_id")["manufacturer_id"].agg(set).to_dict()
    )
    popular_payers = list(
        prior_pdf.groupby("manufacturer_id")["recipient_id"]
        .nunique()
        .sort_values(ascending=False)
        .index
    )
    baseline_hits = sum(
        len(
            set([payer for payer in popular_payers if payer not in known_payers][:10])
            & current_payers.get(recipient, set())
        )
        for recipient, known_payers in prior_payers.items()
    )
    result = queries.relationship_forecast(spark, folder).collect()
    assert sorted(row[:2] for row in result) == [
        (recipient, n) for recipient in sorted(prior_payers) for n in range(1, 11)
    ]
    for recipient, _, payer, is_hit in result:
        assert payer not in prior_payers[recipient] and is_hit == (
            payer in current_payers.get(recipient, ())
        )
    assert sum(row["came_true"] for row in result) >= 1.5 * baseline_hits


def test_forecast_returns_all_eligible_manufacturers_when_fewer_than_top_k(spark):
    payment_data = [
        ("a", "Eye", "1"),
        ("b", "Eye", "1"),
        ("b", "Eye", "3"),
        ("c", "", "2"),
        ("d", "", "2"),
        ("d", "", None),
    ]
    rows = [
        {
            "profile": p,
            "covered_recipient_specialty_1": f"g|{field}",
            "manufacturer_id": m,
        }
        for p, field, m in payment_data
    ]
    predictions = [
        (row[0][-1], row[2])
        for row in rows_of(
            forecast.forecast_new_payers(create_payment_features(spark, *rows))
        )
    ]
    assert predictions == [
        ("a", "3"),
        ("a", "2"),
        ("b", "2"),
        ("c", "1"),
        ("c", "3"),
        ("d", "1"),
        ("d", "3"),
    ]


def test_injected_anomalies_rank_first_with_expected_reasons(spark):
    normal_row = {
        "amount": "20",
        "nature_of_payment": "Meal",
        "manufacturer_id": "m",
        "form_of_payment": "Goods",
    }
    outliers = [
        {**normal_row, "id": "banquet", "amount": "90000"},
        {**normal_row, "id": "shares", "form_of_payment": "Stock"},
    ]
    scored_df = anomalies.score_anomalies(
        create_payment_features(
            spark, *[normal_row] * 50, *outliers, {"id": "bare", "amount": "0"}
        )
    )
    ranked = rows_of(
        scored_df, "anomaly_rank", "record_id", "main_reason", "anomaly_score"
    )
    assert ranked[:2] == [
        (1, "banquet", "amount_for_nature", pytest.approx(2 * math.log(51))),
        (2, "shares", "form_for_nature", pytest.approx(math.log(51))),
    ]
    assert [(row[0], *row[2:]) for row in ranked[2:]] == [
        (rank, None, 0) for rank in range(3, 54)
    ]


def test_product_features_are_independent_of_slot_position(spark):
    def make_product_fields(**slots):
        return {
            f"product_{field}{slot}": name
            for slot, name in slots.items()
            for field in ("category", "type")
        }

    rows = [
        *[make_product_fields(_1="Usual")] * 50,
        {"id": "moved", **make_product_fields(_2="Usual")},
    ]
    features_df = create_payment_features(
        spark, *rows, {"id": "odd", **make_product_fields(_1="Usual", _5="Odd")}
    )
    ranked = rows_of(
        anomalies.score_anomalies(features_df),
        "anomaly_rank",
        "record_id",
        "anomaly_score",
    )
    assert ranked[0] == (1, "odd", pytest.approx(2 * math.log(52)))
    assert {score for _, _, score in ranked[1:]} == {0}
    assert rows_of(features_df.groupBy("product_types").count()) == [
        (["Odd", "Usual"], 1),
        (["Usual"], 51),
    ]


def test_fit_logs_warning_when_max_iterations_is_reached(spark, caplog, monkeypatch):
    monkeypatch.setattr(payment_models, "MAX_ITERATIONS", 1)
    rows = (
        {**EARLY, "amount": str(3**n), "manufacturer_id": str(n % 3)} for n in range(7)
    )
    payment_models.expected_amounts(create_payment_features(spark, *rows), CUTOFF)
    assert "before it converged" in caplog.text


def test_every_feed_payment_has_an_anomaly_rank(spark):
    ranked = rows_of(
        queries.payment_anomaly_scores(spark, get_data_dir("sf0.01")),
        "anomaly_rank",
        "anomaly_score",
    )
    ranks, scores = zip(*ranked)
    assert ranks == tuple(
        range(
            1,
            len(
                get_reference_sql_result(
                    get_data_dir("sf0.01"), "fact_payment", "record_id"
                )
            )
            + 1,
        )
    )
    assert list(scores) == sorted(scores, reverse=True)
