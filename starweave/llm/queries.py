"""Each operator with production settings, as ``(spark, data_dir) -> DataFrame`` over whole tables.

The operators return texts, spans, ids and files. These reports reduce them to sizes and digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from starweave.llm.exact_dedup import find_exact_duplicates
from starweave.llm.html_extraction import BlockLabeller
from starweave.llm.mixing import MixConfig, mix_sources
from starweave.llm.packing import pack_documents
from starweave.llm.simhash import SimHashParams, find_near_duplicates
from starweave.llm.suffix_dedup import remove_repeated_passages
from starweave.llm.token_shards import TokenCorpus
from starweave.llm.tokenizing import Vocabulary
from starweave.llm.top_k import quantise_embeddings, find_top_inner_products
from starweave.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel
from starweave.llm.warc import read_archives, resolve_revisits, write_archives
from starweave.plans.scratch import new_scratch_path

NEAR_DEDUP_PARAMS = SimHashParams(shingle_words=4, max_distance=4)

# The curated sources by domain. Any other source counts as web text.
CURATED_SOURCES = {
    "news": ("src10", "src11", "src12", "src13"),
    "books": ("src14", "src15", "src16", "src17"),
    "science": ("src18", "src19"),
}

# The token budget equals the corpus size. Curated text is upweighted, capped at two epochs.
TRAINING_MIX = MixConfig(
    domains={
        source: domain
        for domain, sources in CURATED_SOURCES.items()
        for source in sources
    },
    default_domain="web",
    domain_weights={"web": 50, "news": 15, "books": 20, "science": 15},
    language_weights={"en": 11, "de": 3, "fr": 3, "es": 3},
    source_weights={"src0": 4},
    max_epochs=2,
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the named Parquet table from a dataset directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case; the largest id is kept."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop("key")


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing previously seen passages of at least 100 bytes."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_bytes=100
    )
    n_removed = aggregate(
        "spans", lit(0).cast("long"), lambda acc, s: acc + s.stop - s.start
    )
    return cleaned.select(
        "doc_id",
        (length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its component's smallest id (Hamming distance <= 4)."""
    groups = find_near_duplicates(
        read_table(spark, data_dir, "documents"), NEAR_DEDUP_PARAMS
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents selected by ``TRAINING_MIX``, with one row per document and epoch."""
    return mix_sources(read_table(spark, data_dir, "documents"), TRAINING_MIX).drop(
        "key"
    )


def token_shard_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token shards, and read back their offsets, sizes and checksums."""
    vocabulary = Vocabulary.named("byte_bpe_50k.json", end_id=2)
    docs = read_table(spark, data_dir, "documents")
    stored_docs = TokenCorpus.write(
        docs, new_scratch_path(spark), vocabulary
    ).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def closest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 inner-product neighbours of every 50th vector, after quantising to 1/256."""
    vectors = quantise_embeddings(read_table(spark, data_dir, "embeddings"), scale=256)
    return find_top_inner_products(
        vectors, vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout split used for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train the toxicity classifier on ``docs``, excluding held-out labels."""
    return ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    scores = train_toxicity_model(spark, docs, data_dir).score(docs)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def pack_training_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into 4,096-token sequences, including each piece's checksum and token ids."""
    pieces = pack_documents(
        docs, Vocabulary.named("word_bpe_49k.json", end_id=1), capacity=4096
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_training_documents(read_table(spark, data_dir, "documents")).drop("ids")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC archives, read them back and resolve revisit records."""
    files = write_archives(
        read_table(spark, data_dir, "pages"), new_scratch_path(spark)
    )
    return resolve_revisits(read_archives(files))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text without boilerplate, and add its character count."""
    pages = read_table(spark, data_dir, "pages")
    texts = BlockLabeller.fit(pages).extract(pages)
    return texts.withColumn("n_chars", length("text").cast("long"))
