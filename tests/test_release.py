"""A release matches the output of the individual jobs and is published atomically."""

import json
from pathlib import Path

import pytest
from starweave.operators.boosting import BoostingParams
from starweave.operators.neighbors import NeighborModel, NeighborSettings
from starweave.schema import SIDES
from starweave.sources.literals import create_small_df
from starweave.sources.readers import read_output
from starweave.sources.sinks import write_predictions
from tests.support import (
    assert_same_rows,
    write_lines,
)

SMALL_BOOSTING_PARAMS = BoostingParams(n_trees=2)


def write_files(folder: Path, tables: dict[str, list[tuple]]) -> str:
    for name in ("train_ratings", "val_ratings", "test_pairs"):
        rows = sorted(tables.get(name, []))
        lines = (
            ",".join("" if field is None else str(field) for field in row[1:])
            for row in rows
        )
        write_lines(folder / f"{name}.csv", ["user_id,business_id,stars", *lines])
    for side in SIDES:
        keys = ("position", side.id, "review_count", side.profile_stars)
        records = (
            dict(zip(keys, row))
            for row in sorted(tables.get(f"{side.kind}_profiles", []))
        )
        write_lines(folder / f"{side.kind}.json", map(json.dumps, records))
    return str(folder)


@pytest.mark.parametrize(
    "more", [[], ["a,b", "two\nlines"]], ids=["unquoted", "quoted"]
)
def test_published_ids_round_trip(spark, tmp_path, more):
    rows = [
        (raw_id, raw_id, 0.1)
        for raw_id in ['"u1"', ' a"b ', "#c", "\\", "", "user_id", *more]
    ]
    predictions = create_small_df(
        spark, rows, "user_id string, business_id string, prediction double"
    )
    is_quoted = write_predictions(predictions, str(tmp_path))
    assert is_quoted == bool(more)
    assert_same_rows(read_output(spark, str(tmp_path), is_quoted), rows)


def test_relaxing_neighbor_settings_requires_refit(empty):
    with pytest.raises(ValueError, match="other links"):
        NeighborModel.fit(empty.train).stricter(NeighborSettings(min_common=2))
