"""Fixtures for the training-data tests."""

import pytest
from pyspark.sql import DataFrame

from starweave.llm import tasks
from tests.llm.corpus import get_physical_plan


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the physical plans of the intermediate DataFrames materialized during the test."""
    plans = []
    original_materialize = tasks.materialize

    def spy_materialize(df: DataFrame) -> DataFrame:
        plans.append(get_physical_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(tasks, "materialize", spy_materialize)
    return plans
