"""Job entry points that run operators on input and output paths. All tables are Parquet."""

from pyspark.sql import DataFrame, SparkSession

from starweave import filesystem
from starweave.llm import exact_dedup, mixing, packing, simhash, suffix_dedup, warc
from starweave.llm.html_extraction import BlockLabeller
from starweave.llm.simhash import SimHashParams
from starweave.llm.token_shards import TokenCorpus
from starweave.llm.tokenizing import Vocabulary
from starweave.llm.top_k import quantise_embeddings, find_top_inner_products
from starweave.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel
from starweave.llm.warc import ArchiveParams
from starweave.sources.sinks import write_table


def archive_pages(
    spark: SparkSession,
    pages_path: str,
    folder: str,
    params: ArchiveParams = ArchiveParams(),
) -> DataFrame:
    """Write pages as WARC archives with deduplicated payloads."""
    return warc.write_archives(spark.read.parquet(pages_path), folder, params)


def unpack_archives(
    spark: SparkSession, archives_path: str, output_path: str, strict: bool = True
) -> DataFrame:
    """Verify the WARC archives under a path and write their records as a table."""
    records = warc.read_archives(warc.find_archives(spark, archives_path), strict)
    return write_table(records, output_path)


def extract_main_texts(
    spark: SparkSession, pages_path: str, output_path: str
) -> DataFrame:
    """Train a boilerplate classifier on a sample of the pages and write each page's main text."""
    pages = spark.read.parquet(pages_path)
    return write_table(BlockLabeller.fit(pages).extract(pages), output_path)


def train_toxicity(
    spark: SparkSession, docs_path: str, labels_path: str, model_path: str
) -> None:
    """Train a toxicity model on labelled documents and save it as a JSON file."""
    model = ToxicityModel.fit(
        spark.read.parquet(docs_path), spark.read.parquet(labels_path)
    )
    model.save(spark, model_path)


def drop_toxic(
    spark: SparkSession,
    model_path: str,
    docs_path: str,
    output_path: str,
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Write the documents that a saved toxicity model scores below the threshold."""
    model = ToxicityModel.load(spark, model_path)
    return write_table(
        model.drop_toxic(spark.read.parquet(docs_path), threshold), output_path
    )


def drop_exact_copies(
    spark: SparkSession, docs_path: str, output_path: str
) -> DataFrame:
    """Deduplicate documents by exact text match and write the result."""
    deduplicated = exact_dedup.drop_exact_duplicates(spark.read.parquet(docs_path))
    return write_table(deduplicated, output_path)


def drop_near_copies(
    spark: SparkSession,
    docs_path: str,
    output_path: str,
    params: SimHashParams = SimHashParams(),
) -> DataFrame:
    """Write one document from each cluster of SimHash near-duplicates."""
    deduplicated = simhash.drop_near_duplicates(spark.read.parquet(docs_path), params)
    return write_table(deduplicated, output_path)


def cut_repeated_passages(
    spark: SparkSession, docs_path: str, output_path: str, min_bytes: int = 100
) -> DataFrame:
    """Remove passages that occurred earlier and write each document with its removed spans."""
    deduplicated = suffix_dedup.remove_repeated_passages(
        spark.read.parquet(docs_path), min_bytes
    )
    return write_table(deduplicated, output_path)


def mix_sources(
    spark: SparkSession, docs_path: str, mix_path: str, output_path: str
) -> DataFrame:
    """Sample and write documents according to a JSON file with the fields of ``MixConfig``."""
    config = mixing.MixConfig(**filesystem.read_json(spark, mix_path))
    return write_table(
        mixing.mix_documents(spark.read.parquet(docs_path), config), output_path
    )


def write_token_shards(
    spark: SparkSession,
    docs_path: str,
    tokenizer_path: str,
    folder: str,
    end_id: int = 2,
) -> DataFrame:
    """Tokenize the documents into searchable binary shards."""
    vocabulary = Vocabulary(filesystem.get_qualified_uri(spark, tokenizer_path), end_id)
    return TokenCorpus.write(
        spark.read.parquet(docs_path), folder, vocabulary
    ).manifest()


def pack_sequences(
    spark: SparkSession,
    docs_path: str,
    tokenizer_path: str,
    output_path: str,
    end_id: int = 1,
    capacity: int = 4096,
) -> DataFrame:
    """Tokenize the documents, pack them into training sequences and write the result."""
    vocabulary = Vocabulary(filesystem.get_qualified_uri(spark, tokenizer_path), end_id)
    pieces = packing.pack_documents(spark.read.parquet(docs_path), vocabulary, capacity)
    return write_table(packing.assemble_sequences(pieces), output_path)


def search_embeddings(
    spark: SparkSession,
    embeddings_path: str,
    queries_path: str,
    output_path: str,
    k: int = 5,
    scale: int = 256,
) -> DataFrame:
    """Write each query's exact top-k by inner product, with a quantisation step of 1 / ``scale``."""
    vectors, queries = (
        quantise_embeddings(spark.read.parquet(path), scale)
        for path in (embeddings_path, queries_path)
    )
    return write_table(find_top_inner_products(vectors, queries, k), output_path)
