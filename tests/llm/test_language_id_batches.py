import numpy as np
import pytest

from ledgerlight.llm.language_id import identify_languages, train_language_model
from ledgerlight.sources.dataset import read_table
from tests.support import get_data_dir


def test_model_and_predictions_are_independent_of_partitioning(spark):
    docs = read_table(spark, get_data_dir("sf0.01"), "documents")
    partitioned_dfs = docs.coalesce(1), docs.repartition(5, "doc_id")
    model, repartitioned_model = map(train_language_model, partitioned_dfs)
    assert np.array_equal(
        model.log_probabilities, repartitioned_model.log_probabilities
    )
    coalesced_preds, repartitioned_preds = (
        sorted(identify_languages(df, model).collect()) for df in partitioned_dfs
    )
    assert [row.lang_pred for row in coalesced_preds] == [
        row.lang_pred for row in repartitioned_preds
    ]
    assert [row.score for row in coalesced_preds] == pytest.approx(
        [row.score for row in repartitioned_preds], abs=1e-5
    )
