"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input schema, including extra columns of any name. Every stage
treats null text as empty, treats a null id as a regular id, processes text without truncation, and
returns an empty DataFrame for empty input.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starweave.llm import queries
from starweave.llm.exact_dedup import drop_exact_duplicates
from starweave.llm.mixing import mix_documents
from starweave.llm.simhash import drop_near_duplicates
from starweave.llm.tasks import store

# A second epoch would reintroduce duplicates right after deduplication. Instead, approximate the
# target weights by dropping 20% of the tokens from the most overrepresented sources.
SINGLE_EPOCH_MIX = replace(queries.TRAINING_MIX, max_epochs=1, budget_share=0.8)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the dataset's labels and drop the documents it flags.

    Null labels are ignored, empty texts score lowest, and duplicate rows are all kept or dropped.
    """
    return queries.train_toxicity_model(spark, docs, sf_dir).drop_toxic(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the document with the largest id.

    All empty texts form one group. For tied ids or duplicate rows, only one row is kept.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each SimHash cluster.

    Texts without words form one cluster. For tied ids or duplicate rows, only one row is kept.
    """
    return drop_near_duplicates(docs, queries.NEAR_DEDUP_PARAMS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample each domain, language and source according to the target weights.

    A null language or source forms its own stratum, and duplicate rows are counted once.
    """
    return mix_documents(docs, SINGLE_EPOCH_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its position and token ids.

    Empty text yields only the end token, long text is chunked, and duplicate rows are all packed.
    """
    return queries.pack_training_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
