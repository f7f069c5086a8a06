"""Tests for hierarchical token budgets (against hand-computed cases) and document sampling."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import lit
from starweave.llm.mixing import (
    MixConfig,
    compute_leaf_budgets,
    mix_sources,
    mix_documents,
)
from starweave.sources.literals import create_small_df
from tests.llm.corpus import (
    edge_case_rows,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

COLUMNS = "doc_id bigint, text string, lang string, source string"
LEAF_COLUMNS = "leaf array<string>, supply bigint"

MIX = MixConfig(
    domains={"big": "web", "small": "web", "rare": "books"},
    domain_weights={"web": 2, "books": 1, "other": 0.5},
    language_weights={"en": 3},
    max_epochs=3,
)

SUPPLIES = [
    (["web", "en", "a"], 1000),
    (["web", "en", "b"], 10),
    (["web", "de", "a"], 1000),
    (["books", "en", "c"], 1000),
]


def table(spark, rows: list[tuple]):
    return with_conflicting_columns(create_small_df(spark, rows, COLUMNS))


def make_rows_with_sources() -> list[tuple]:
    sources = [
        "big",
        "big",
        "big",
        "small",
        "big",
        None,
        "big",
        "big",
        "small",
        "big",
        "rare",
    ]
    base_rows = [(i, prose(i, 5 + i % 40)) for i in range(100, 700)]
    tagged_rows = [
        (*row, ("en", "de", None)[i % 3], sources[i % 11])
        for i, row in enumerate(base_rows)
    ]
    return tagged_rows + [(*row, "en", "big") for row in edge_case_rows()]


@pytest.mark.parametrize(
    ("mix", "expected"),
    [
        (MixConfig(token_budget=64), [8, 8, 16, 32]),
        (MixConfig(token_budget=800, max_epochs=1), [190, 10, 200, 400]),
        (MixConfig(token_budget=800, max_epochs=3), [170, 30, 200, 400]),
        (MixConfig(token_budget=2600, max_epochs=1), [790, 10, 800, 1000]),
        (
            MixConfig(token_budget=2500, max_epochs=1, language_weights={"en": 9}),
            [1000, 10, 490, 1000],
        ),
        (MixConfig(token_budget=10**6, max_epochs=2), [2000, 20, 2000, 2000]),
        (
            MixConfig(
                token_budget=40, domain_weights={"books": 0}, source_weights={"a": 3}
            ),
            [15, 5, 20],
        ),
    ],
)
def test_unused_budget_is_redistributed_to_siblings_before_ancestors(
    spark, mix, expected
):
    budgets = compute_leaf_budgets(create_small_df(spark, SUPPLIES, LEAF_COLUMNS), mix)
    assert_same_rows(
        budgets, [(leaf, budget) for (leaf, _), budget in zip(SUPPLIES, expected)]
    )


def test_rounded_budgets_sum_to_token_budget(spark):
    leaves = [([f"d{i % 3}", f"l{i % 7}", f"s{i}"], 1 + i * i) for i in range(60)]
    budgets = compute_leaf_budgets(
        create_small_df(spark, leaves, LEAF_COLUMNS), MixConfig(token_budget=10_007)
    )
    assert sum(row.budget for row in budgets.collect()) == 10_007


def test_seed_changes_sample_with_explicit_token_counts(spark):
    docs = table(spark, [(i, None, "en", "big") for i in range(200)])
    mix = MixConfig(token_budget=95)
    first_sample, second_sample = (
        {
            row.doc_id
            for row in mix_sources(docs, replace(mix, seed=seed), lit(10)).collect()
        }
        for seed in (1, 2)
    )
    assert len(first_sample) == len(second_sample) == 10
    assert first_sample != second_sample


def test_handles_zero_token_input_and_uses_no_python_udfs(spark, stored_plans):
    assert mix_documents(table(spark, []), MIX).count() == 0
    mixed = mix_documents(table(spark, [(None, None, None, None)]), MIX)
    assert mixed.count() == 0
    for plan in [*stored_plans, get_physical_plan(mixed)]:
        assert not any(
            keyword in plan for keyword in ("Python", "Pandas", "MapInArrow")
        )


def test_negative_weight_raises_value_error():
    with pytest.raises(ValueError):
        MixConfig(source_weights={"a": -1})
