"""End-to-end tests that chain the CLI jobs, from pages to packed sequences."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from starweave.llm.__main__ import main
from starweave.llm.token_shards import TokenCorpus
from starweave.llm.tokenizing import Vocabulary


@pytest.fixture
def run(spark, tmp_path):
    def run_job(command: str, *inputs: object):
        main([command, *map(str, inputs), str(tmp_path / command)])
        return tmp_path / command

    return run_job


def test_jobs_convert_documents_to_sequences_and_shards(spark, samples, tmp_path, run):
    docs, labels = (
        samples / "sf0.001" / f"{name}.parquet" for name in ("documents", "labels")
    )
    mix_config = tmp_path / "mix.json"
    tokenizer = Vocabulary.named("byte_bpe_50k.json", 0).path
    mix_config.write_text(
        json.dumps({"language_weights": {"fr": 0}, "budget_share": 1.5})
    )

    non_toxic = run("drop-toxic", run("train-toxicity", docs, labels), docs)
    deduped = run("drop-near-copies", run("drop-exact-copies", non_toxic))
    mixed = run("mix-sources", deduped, mix_config)
    stages = [
        spark.read.parquet(str(path)) for path in (docs, non_toxic, deduped, mixed)
    ]
    assert stages[0].count() > stages[1].count() > stages[2].count() < stages[3].count()
    assert stages[3].filter("lang = 'fr'").isEmpty()
    span_deduped = spark.read.parquet(str(run("cut-repeated-passages", deduped)))
    assert span_deduped.count() == stages[2].count()

    sequences = spark.read.parquet(str(run("pack-sequences", mixed, tokenizer)))
    manifest = TokenCorpus(
        spark, str(run("write-token-shards", mixed, tokenizer))
    ).manifest()
    n_packed_bytes = sequences.agg(F.sum(length("ids"))).first()[0]
    assert n_packed_bytes == 4 * manifest.agg(F.sum("n_tokens")).first()[0]


def test_archive_round_trip_and_embedding_search(spark, samples, run):
    pages, embeddings = (
        samples / "sf0.001" / f"{name}.parquet" for name in ("pages", "embeddings")
    )
    records = spark.read.parquet(
        str(run("unpack-archives", run("archive-pages", pages)))
    )
    unpacked = records.select("page_id", "url", col("payload").cast("string"))
    assert sorted(unpacked.collect()) == sorted(
        spark.read.parquet(str(pages)).collect()
    )

    neighbors = spark.read.parquet(
        str(run("search-embeddings", embeddings, embeddings))
    )
    assert neighbors.count() == 5 * spark.read.parquet(str(embeddings)).count()
