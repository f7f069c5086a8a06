"""Tests for the built-in queries and pipeline on samples, against SQL, brute force and labels."""

import hashlib
import html
import math
import re
from zlib import crc32

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from starweave.llm import queries, queries_sql
from starweave.llm.tasks import store
from tests.llm import brute_force
from tests.llm.corpus import documents, edge_case_rows
from tests.support import assert_same_rows, write_parquet


@pytest.fixture(scope="module")
def sample(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def texts(spark, sample) -> list[tuple[int, str]]:
    docs = queries.read_table(spark, sample, "documents")
    return sorted(map(tuple, docs.select("doc_id", "text").collect()))


def checksum(ids: list[int]) -> int:
    return crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicate_groups, queries_sql.EXACT_DUPLICATE_GROUPS),
        (queries.closest_embeddings, queries_sql.CLOSEST_EMBEDDINGS),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
    ],
    ids=["duplicates", "embeddings", "archives"],
)
def test_query_matches_reference_sql(spark, sample, query, statement):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings", "pages"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{sample}/{name}.parquet'")
        expected = conn.sql(statement)
        actual = query(spark, sample)
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())


def test_repeated_passage_report(spark, sample, texts):
    expected = []
    for doc_id, remaining, spans in brute_force.remove_duplicate_spans(texts, 100):
        n_removed = sum(stop - start for start, stop in spans)
        digest = hashlib.sha256(remaining).hexdigest()
        expected.append(
            (doc_id, len(remaining) + n_removed, n_removed, len(spans), digest)
        )
    assert_same_rows(queries.repeated_passage_report(spark, sample), expected)


def test_near_duplicate_groups(spark, sample, texts):
    fingerprints = [brute_force.fingerprint(text) for _, text in texts]
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", texts[reachable.argmax()][0])
        for (doc_id, _), fingerprint, reachable in zip(
            texts, fingerprints, brute_force.reachability_matrix(fingerprints, 4)
        )
    ]
    assert_same_rows(queries.near_duplicate_groups(spark, sample), expected)


def test_token_shard_contents(spark, sample, texts):
    expected, offset = [], 0
    for doc_id, text in texts:
        ids = [*brute_force.token_ids("byte_bpe_50k.json", text), 2]
        expected.append((doc_id, offset, len(ids), checksum(ids)))
        offset += len(ids)
    assert_same_rows(queries.token_shard_contents(spark, sample), expected)


def test_packed_pieces_use_minimum_sequence_count(spark, sample, texts):
    expected = []
    for doc_id, text in texts:
        ids = [*brute_force.token_ids("word_bpe_49k.json", text), 1]
        chunks = (ids[start : start + 4096] for start in range(0, len(ids), 4096))
        expected += [
            (doc_id, i, 4096 * i, len(c), checksum(c)) for i, c in enumerate(chunks)
        ]
    pieces = queries.packed_pieces(spark, sample).collect()
    assert_same_rows([row[:5] for row in pieces], expected)
    n_tokens = sum(row.length for row in pieces)
    assert len({row.sequence_id for row in pieces}) == math.ceil(n_tokens / 4096)


def test_source_mix_matches_domain_weights(spark, samples):
    mixed = queries.source_mix(spark, str(samples / "sf0.1"))
    token_counts = dict(mixed.groupBy("domain").sum("n_tokens").collect())
    shares = {
        domain: 100 * n / sum(token_counts.values())
        for domain, n in token_counts.items()
    }
    assert shares == pytest.approx(queries.TRAINING_MIX.domain_weights, abs=1)


def test_toxicity_precision_and_recall_on_held_out_labels(spark, samples):
    data_dir = str(samples / "sf0.1")
    labels = queries.read_table(spark, data_dir, "labels")
    rows = queries.toxicity_scores(spark, data_dir).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    y_pred, y_true = np.array(
        [(row.predicted, row.toxic) for row in rows if row.held_out]
    ).T
    assert y_true[y_pred == 1].mean() > 0.95
    assert y_pred[y_true == 1].mean() > 0.9


def test_page_main_texts_match_article_content(spark, sample):
    expected = []
    for page_id, url, markup in queries.read_table(spark, sample, "pages").collect():
        article = markup[markup.index("<article>") : markup.index("</article>")]
        blocks = (
            html.unescape(re.sub("<.*?>", "", part)) for part in article.split("<p>")
        )
        text = "\n\n".join(" ".join(block.split()) for block in blocks if block.strip())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_main_texts(spark, sample), expected)


def test_pipeline_applies_every_stage(spark, sample, texts, monkeypatch):
    stage_outputs = []

    def spy_store(df):
        stage_outputs.append(store(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "store", spy_store)
    pieces = corpus_pipeline.run(spark, sample).collect()
    input_dtypes = queries.read_table(spark, sample, "documents").dtypes
    assert [output.dtypes for output in stage_outputs[:-1]] == [input_dtypes] * 4
    non_toxic, exact_deduped, near_deduped, mixed = (
        sorted(map(tuple, output.select("doc_id", "text").collect()))
        for output in stage_outputs[:-1]
    )
    assert (
        set(texts)
        > set(non_toxic)
        > set(exact_deduped)
        > set(near_deduped)
        > set(mixed)
    )
    assert len(non_toxic) > 0.85 * len(texts)
    assert exact_deduped == sorted(
        {text.encode().lower(): (i, text) for i, text in non_toxic}.values()
    )
    reachable = brute_force.reachability_matrix(
        [brute_force.fingerprint(text) for _, text in exact_deduped], 4
    )
    assert near_deduped == [
        exact_deduped[index] for index in np.unique(reachable.argmax(axis=1))
    ]
    assert sorted(row.doc_id for row in pieces if row.piece == 0) == [
        i for i, _ in mixed
    ]


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_pipeline_handles_edge_cases_and_empty_input(spark, tmp_path, rows):
    null_expr = "cast(NULL AS string)"
    docs = documents(spark, rows).selectExpr(
        "*", f"{null_expr} AS lang", f"{null_expr} AS source"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(doc_id, 0 if doc_id else None) for doc_id, _ in rows]
    write_parquet(tmp_path / "labels.parquet", labels, "doc_id bigint, toxic bigint")
    packed_doc_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert bool(packed_doc_ids) == bool(rows)
    assert packed_doc_ids <= {doc_id for doc_id, _ in rows} - {23, 24, 25}
