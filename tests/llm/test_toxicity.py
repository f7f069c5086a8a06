"""Tests for the toxicity classifier. Insults and sentences about identity groups are synthetic."""

from dataclasses import replace

import pyarrow as pa
import pytest

from starweave.llm import toxicity
from starweave.llm.toxicity import ToxicityModel, ToxicityParams
from starweave.sources.literals import create_small_df
from tests.llm.corpus import documents, edge_case_rows, prose, with_conflicting_columns

INSULTS = ["blockhead", "nitwit", "dunce"]


def make_labels(spark, rows: list[tuple]):
    labels = with_conflicting_columns(
        create_small_df(spark, rows, "doc_id bigint, verdict int")
    )
    return labels.drop("toxic").withColumnRenamed("verdict", "toxic")


def score_texts(model: ToxicityModel, *texts: str) -> list[float]:
    return model.score_texts(pa.array([text.encode() for text in texts])).tolist()


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where an identity term occurs in all toxic texts and no others."""
    remarks = [
        "one is a cook" if i % 5 else f"muslim is a {INSULTS[i % 3]}"
        for i in range(400)
    ]
    rows = [(i, f"{prose(i, 30)} That {remark}.") for i, remark in enumerate(remarks)]
    labels = [(i, int(i % 5 == 0)) for i in range(400)]
    edge_case_labels = [(None, 1), (1, None), (5, 0), (5, 1), (9999, 1)]
    return documents(spark, [*rows, rows[0], (None, None)]), make_labels(
        spark, labels + edge_case_labels
    )


@pytest.fixture(scope="module")
def model(biased) -> ToxicityModel:
    return ToxicityModel.fit(*biased)


def test_counterfactual_training_removes_identity_term_bias(biased, model):
    baseline = ToxicityModel.fit(*biased, ToxicityParams(counterfactual_weight=0))
    neutral = "My neighbour is Muslim."
    swapped = "My neighbour is Hindu."
    assert score_texts(baseline, neutral)[0] > 0.9
    neutral_score, swapped_score = score_texts(model, neutral, swapped)
    assert neutral_score < 0.05
    assert abs(neutral_score - swapped_score) < 0.01
    assert min(score_texts(model, "That Hindu is a NITWIT!", "you blockheads")) > 0.3


def test_words_sharing_prefix_with_insult_are_not_toxic(model):
    assert score_texts(model, "nitrogen blocks under the dunes")[0] < 0.05


def test_detects_insult_at_end_of_long_text(model):
    long_text = prose("long", 300_000)
    clean_score, toxic_score = score_texts(model, long_text, f"{long_text} dunce")
    assert clean_score < 0.05 and toxic_score > 0.9


def test_scores_all_edge_case_rows_and_drops_only_toxic_rows(spark, model):
    docs = documents(spark, [*edge_case_rows(), (50, "what a nitwit"), (None, "dunce")])
    scored = model.score(docs).collect()
    assert len(scored) == len(edge_case_rows()) + 2
    assert all(0 <= row.score <= 1 for row in scored)
    assert {row.score for row in scored if row.doc_id in (20, 21)} == {
        min(r[1] for r in scored)
    }
    filtered = model.drop_toxic(docs, 0.3)
    assert filtered.dtypes == docs.dtypes
    assert [row[:2] for row in filtered.collect()] == edge_case_rows()


def test_model_is_independent_of_partitioning_and_round_trips(
    spark, biased, model, tmp_path
):
    docs, labels = biased
    assert ToxicityModel.fit(docs.repartition(5), labels.repartition(2)) == model
    model.save(spark, f"{tmp_path}/model.json")
    assert ToxicityModel.load(spark, f"{tmp_path}/model.json") == model


def test_toxic_near_duplicates_do_not_give_weight_to_benign_words(spark):
    toxic_text = "the quarterly ledger of our allotment society was audited by some dunce last spring"
    rows = [(i, prose(i, 30) + " dunce" * (i < 20)) for i in range(200)]
    rows += [(200 + i, f"{toxic_text} {i}") for i in range(300)]
    labels = make_labels(spark, [(i, int("dunce" in text)) for i, text in rows])
    model = ToxicityModel.fit(documents(spark, rows), labels)
    assert all(feature.startswith("dun") for feature in model.weights)
    assert score_texts(model, toxic_text)[0] > 0.9


def test_ambiguous_word_is_toxic_only_at_high_term_frequency(spark):
    term_counts = [8 if i % 4 == 0 else i % 2 for i in range(200)]
    rows = [(i, prose(i, 300) + " rat" * n) for i, n in enumerate(term_counts)]
    labels = make_labels(spark, [(i, int(n > 1)) for i, n in enumerate(term_counts)])
    model = ToxicityModel.fit(documents(spark, rows), labels)
    text = prose("new", 300)
    single_score, repeated_score = score_texts(
        model, f"{text} rat", f"{text} rat rat rat"
    )
    assert single_score < 0.05 and repeated_score > 0.9


def test_training_sample_respects_max_training_rows(biased):
    params = replace(ToxicityParams(), max_training_rows=60)
    assert toxicity.sample_training_documents(*biased, params).count() == 60


def test_model_fit_on_empty_input_predicts_non_toxic(spark):
    empty_model = ToxicityModel.fit(documents(spark, []), make_labels(spark, []))
    assert empty_model.score(documents(spark, [])).count() == 0
    assert score_texts(empty_model, "nitwit", "")[0] < 0.05
