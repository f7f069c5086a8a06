"""Check the exported tree table and prediction explanations against a pure-Python reference."""

import json
import math
from collections import Counter, namedtuple
from itertools import permutations

import pytest

from starweave import cli
from starweave.operators.boosting import BoostedModel, BoostingParams
from starweave.operators.cells import build_training_cells
from starweave.operators.explanations import EFFECTS, explain_predictions
from starweave.operators.features import FEATURE_DEFAULTS, FEATURES
from starweave.operators.tree_table import tree_table
from starweave.sources.literals import create_small_df

FEATURE_COLUMNS = ", ".join(f"{name} double" for name in FEATURES)
UNSAMPLED_PARAMS = BoostingParams(n_trees=5)
SUBSAMPLED_PARAMS = BoostingParams(
    n_trees=3, min_leaf_ratings=20, cell_share=0.6, feature_share=0.5
)


class ExportedTreeScorer:
    """Scores rows using only the exported tree nodes."""

    def __init__(self, table):
        Node = namedtuple("Node", table.columns)
        self.nodes = {row[:2]: Node(*row) for row in table.collect()}
        self.trees = sorted({tree for tree, _ in self.nodes})

    def visited(self, row):
        for tree in self.trees:
            yield (node := self.nodes[tree, 1])
            while node.feature:
                child = 2 * node.node_no + (row[node.feature] > node.threshold)
                yield (node := self.nodes[tree, child])

    def __call__(self, row):
        return sum(node.value for node in self.visited(row) if not node.feature)


@pytest.fixture(scope="module")
def training(town):
    return build_training_cells(town.train, town.profiles)


@pytest.fixture(
    scope="module",
    params=[UNSAMPLED_PARAMS, SUBSAMPLED_PARAMS],
    ids=["plain", "sampled"],
)
def model(request, training):
    return BoostedModel.fit(training[1], request.param)


@pytest.fixture(scope="module")
def scorer(model, training):
    return ExportedTreeScorer(tree_table(model, training[1]))


def test_tree_table_matches_training_predictions_and_row_counts(
    town, training, model, scorer
):
    rows = model.predict(training[0].for_training(town.train)).collect()
    assert scorer.trees == list(range(1, model.params.n_trees + 1))
    assert [scorer(row) for row in rows] == pytest.approx(
        [row.prediction for row in rows]
    )
    visit_counts = Counter(node[:2] for row in rows for node in scorer.visited(row))
    assert visit_counts == {key: node.n_rows for key, node in scorer.nodes.items()}
    for node in scorer.nodes.values():
        assert (
            (node.feature is None)
            == (node.threshold is None)
            == (node.value is not None)
        )


def test_tree_table_matches_model_on_unseen_values_around_thresholds(
    spark, model, scorer
):
    boundary_rows = [
        tuple(float(value if name == node.feature else 3) for name in FEATURES)
        for node in scorer.nodes.values()
        if node.feature
        for value in (
            -1e9,
            node.threshold,
            math.nextafter(node.threshold, math.inf),
            1e9,
        )
    ]
    rows = model.predict(
        create_small_df(spark, boundary_rows, FEATURE_COLUMNS)
    ).collect()
    assert [scorer(row) for row in rows] == pytest.approx(
        [row.prediction for row in rows]
    )


def test_export_applies_and_saves_hyperparameters(spark, town, tmp_path):
    options = ["--n-trees", "2", "--min-leaf-ratings", "200", "--min-gain", "0.0001"]
    cli.main(["export-trees", town.folder, str(tmp_path), *options])
    settings = json.loads((tmp_path / "settings.json").read_text())
    assert BoostingParams(**settings) == BoostingParams(
        2, min_leaf_ratings=200, min_gain=0.0001
    )
    nodes = spark.read.parquet(str(tmp_path / "nodes")).collect()
    assert len(nodes) > 2 and min(node.n_rows for node in nodes) >= 200


def test_feature_effects_match_brute_force_shapley_values(
    town, training, model, scorer
):
    requests_df = training[0].for_scoring(town.requests)
    explanations = {
        row.line_no: row for row in explain_predictions(model, requests_df).collect()
    }
    rows = requests_df.collect()
    assert len(explanations) == len(rows)
    for row in rows:
        effects = dict.fromkeys(FEATURES, 0.0)
        for permutation in permutations(FEATURES):
            feature_values = dict(FEATURE_DEFAULTS)
            for name in permutation:
                previous_score = scorer(feature_values)
                feature_values[name] = row[name]
                effects[name] += (scorer(feature_values) - previous_score) / 24
        actual = explanations[row.line_no]
        assert actual[3:] == pytest.approx(
            (scorer(FEATURE_DEFAULTS), *effects.values(), scorer(row))
        )
        for name, effect_col in zip(FEATURES, EFFECTS):
            assert row[name] != FEATURE_DEFAULTS[name] or actual[effect_col] == 0
