"""Tests that basket sizes are not recomputed for each batch of requests."""

from unittest.mock import Mock

from starweave.operators import histories
from starweave.operators.neighbors import NeighborModel, NeighborSettings
from tests.support import assert_same_rows, session_settings


def test_basket_sizes_are_computed_once_across_fit_and_batches(
    spark, town, monkeypatch
):
    monkeypatch.setattr(
        histories, "basket_sizes", spy := Mock(wraps=histories.basket_sizes)
    )
    model = NeighborModel.fit(town.train, NeighborSettings(min_common=3))
    expected = model.answer(town.requests).collect()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for _ in range(2):
            assert_same_rows(model.answer(town.requests), expected)
    assert spy.call_count == 1
