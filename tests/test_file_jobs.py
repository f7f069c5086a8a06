"""End-to-end CLI tests for jobs that read CSV and JSON Lines files and write CSV."""

import csv
import json

import pytest
from pyspark.sql import DataFrameWriter

from starweave import cli
from starweave.operators.boosting import BoostingParams, ProfileModel
from starweave.schema import PAIR_KEYS, SIDES
from starweave.sources.dataset import Dataset
from starweave.sources.literals import create_small_df
from starweave.sources.readers import read_ratings
from starweave.sources.sinks import write_predictions
from tests import brute_force
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    read_csv_output,
    session_settings,
    write_dataset,
    write_lines,
)

PREDICTIONS_HEADER = "user_id,business_id,prediction"
PREDICTIONS_COLUMNS = "user_id string, business_id string, prediction double"


@pytest.fixture(scope="module")
def rows(town_tables):
    """Return the town dataset without empty IDs, which CSV cannot distinguish from nulls."""
    return {
        name: [row for row in table if "" not in row]
        for name, table in town_tables.items()
    }


@pytest.fixture(scope="module")
def tables(spark, rows, tmp_path_factory):
    return Dataset(spark, write_dataset(tmp_path_factory.mktemp("tables"), rows))


@pytest.fixture(scope="module")
def files(spark, rows, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("files") / "raw export"
    csv_specs = {
        "train_ratings": ("town_train.csv", "user_id, business_id, stars"),
        "val_ratings": ("town_val.csv", "who,what,how many"),
        "test_pairs": ("pairs.csv", "user,business"),
    }
    for table, (filename, header) in csv_specs.items():
        fields = (
            ["" if f is None else str(f) for f in row[1:]]
            for row in sorted(rows[table])
        )
        write_lines(input_dir / filename, [header, *map(",".join, fields), header])
    for side in SIDES:
        keys = ("position", side.id, "review_count", side.profile_stars)
        records = (
            dict(zip(keys, row)) for row in sorted(rows[f"{side.kind}_profiles"])
        )
        write_lines(input_dir / f"{side.kind}.json", map(json.dumps, records))
    return input_dir


def run(*args):
    cli.main([str(arg) for arg in args])


def test_line_order_is_preserved_across_file_splits(spark, rows, files):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        actual = sorted(
            read_ratings(spark, f"{files}/town_train.csv").dropna().collect()
        )
    expected = brute_force.valid_ratings(rows["train_ratings"])
    assert [row[1:] for row in actual] == [row[1:] for row in expected]


def test_neighbor_predictions_match_brute_force(rows, files, tmp_path):
    run(
        "predict-with-neighbors",
        files / "town_train.csv",
        files / "pairs.csv",
        tmp_path,
        "--k",
        3,
    )
    reference_model = brute_force.NeighborPredictor(rows["train_ratings"], 300, 3, 0.0)
    pairs = [row[1:] for row in rows["test_pairs"] if None not in row]
    expected = [(*pair, reference_model.predict(*pair)[0]) for pair in pairs]
    assert_same_rows(read_csv_output(tmp_path, PREDICTIONS_HEADER), expected)


def test_tree_predictions_ignore_request_labels(tables, files, tmp_path):
    run("predict-with-trees", files, files / "town_val.csv", tmp_path, "--n-trees", 2)
    model = ProfileModel.fit(tables.train, tables.profiles, BoostingParams(n_trees=2))
    expected = model.predict(tables.validation.drop("stars")).select(
        *PAIR_KEYS, "prediction"
    )
    assert_same_rows(read_csv_output(tmp_path, PREDICTIONS_HEADER), expected)


def test_query_shows_and_saves_result(spark, files, tmp_path, capsys):
    run("query", "business-rating-means", files, "--show", 2, "--save-result", tmp_path)
    assert "mean_stars" in capsys.readouterr().out
    means_df = spark.read.parquet(str(tmp_path))
    assert means_df.filter("business_id = 'copy0'").first().n_raters == 3


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="train_ratings"):
        run("query", "dedupe-ratings", tmp_path)


def test_unquoted_ids_round_trip_through_read_ratings(spark, tmp_path):
    ids = [
        " padded ",
        '"quoted"',
        'in"side',
        "back\\slash",
        "tab\t",
        "#hash",
        "\U0001f600",
    ]
    rows = [(i, i, 1.0) for i in ids]
    write_predictions(create_small_df(spark, rows, PREDICTIONS_COLUMNS), str(tmp_path))
    assert_same_rows(read_csv_output(tmp_path, PREDICTIONS_HEADER), rows)
    assert_same_rows(read_ratings(spark, str(tmp_path)).drop("line_no"), rows)


def test_special_character_ids_round_trip_through_csv_reader(spark, tmp_path):
    ids = [" padded ", '"quoted"', "a,b", "back\\slash", "tab\t", "#hash", "\U0001f600"]
    write_predictions(
        create_small_df(spark, [(i, i, 1.0) for i in ids], PREDICTIONS_COLUMNS),
        str(tmp_path),
    )
    parts = (
        part.read_text(encoding="utf-8").splitlines()[1:]
        for part in tmp_path.glob("part-*")
    )
    actual = [row for lines in parts for row in csv.reader(lines)]
    assert sorted(actual) == sorted([i, i, "1.0"] for i in ids)


def test_rerun_recovers_from_crash_after_data_write(spark, tmp_path, monkeypatch):
    original_save = DataFrameWriter.save
    output_dir = tmp_path / "out"

    def save_then_crash(*args, **kwargs):
        original_save(*args, **kwargs)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(DataFrameWriter, "save", save_then_crash)
        write_predictions(
            create_small_df(spark, [("u", "b", 1.0)], PREDICTIONS_COLUMNS),
            str(output_dir),
        )
    assert (output_dir / "_SUCCESS").exists()
    write_predictions(
        create_small_df(spark, [("u", "b", 2.0)], PREDICTIONS_COLUMNS), str(output_dir)
    )
    assert read_csv_output(output_dir, PREDICTIONS_HEADER) == [("u", "b", 2.0)]


@pytest.mark.parametrize(
    "name, is_output", [("notes.txt", True), ("part-00000.csv", False)]
)
def test_unrelated_files_are_not_overwritten(spark, tmp_path, name, is_output):
    predictions = create_small_df(spark, [], PREDICTIONS_COLUMNS)
    if is_output:
        write_predictions(predictions, str(tmp_path))
    write_lines(tmp_path / name, ["keep me"])
    with pytest.raises(FileExistsError, match=name):
        write_predictions(predictions, str(tmp_path))
    assert (tmp_path / name).exists()
