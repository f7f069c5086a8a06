"""Exact deduplication using content-defined chunking.

1. Split each text at content-defined boundaries, so identical passages produce identical chunks
   regardless of their offset.
2. Deduplicate the chunks by content, first within each task. This is the only step that shuffles
   text, and no shuffled row is longer than a chunk. It determines which fingerprints are
   collision-free and therefore safe to use as chunk IDs.
3. Compare documents by recipe, the ordered list of their chunk IDs. Two texts are equal if and
   only if their recipes are equal, regardless of hash collisions.

Implemented entirely with DataFrame expressions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count_if,
    element_at,
    explode,
    flatten,
    get,
    least,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from starweave.llm.documents import (
    ascii_lower,
    document_key,
    select_documents_by_key,
    text_or_empty,
)
from starweave.llm.tasks import store
from starweave.plans.joins import lookup

# A phrase ends at the next period or newline, or after 256 characters. Empty text is one phrase.
PHRASE_PATTERN = r"(?s)[^.\n]{0,255}.|\A\z"


@dataclass(frozen=True)
class ChunkingParams:
    """Parameters for content-defined chunking.

    A chunk ends after a phrase whose hash is divisible by ``mean_phrases``, or after
    ``max_phrases`` phrases. These settings never affect which texts are considered equal; lowering
    ``fingerprint_bits`` only causes more hash collisions.
    """

    mean_phrases: int = 16
    max_phrases: int = 64
    fingerprint_bits: int = 64

    def fingerprint(self) -> Column:
        """Hash the ``chunk`` column into a ``fingerprint`` column."""
        truncated_hash = shiftrightunsigned(
            xxhash64("chunk"), 64 - self.fingerprint_bits
        )
        return truncated_hash.alias("fingerprint")


def split_into_chunks(
    docs: DataFrame, chunking: ChunkingParams = ChunkingParams()
) -> DataFrame:
    """Normalise each text and split it into contiguous, non-overlapping chunks.

    Output columns: ``key, text_sha256, position, chunk``.
    """
    phrases = col("phrases")
    n_phrases = size("phrases")

    def is_chunk_boundary(position: Column) -> Column:
        is_anchor = xxhash64(element_at(phrases, position)) % chunking.mean_phrases == 0
        return is_anchor | (position == n_phrases)

    def split_segment(end: Column, index: Column) -> Column:
        def build_chunk(chunk_start: Column) -> Column:
            positions = sequence(
                chunk_start, least(chunk_start + chunking.max_phrases - 1, end)
            )
            return array_join(
                transform(positions, lambda pos: element_at(phrases, pos)), ""
            )

        start = coalesce(get("ends", index - 1), lit(0)) + 1
        return transform(sequence(start, end, lit(chunking.max_phrases)), build_chunk)

    chunks = flatten(transform("ends", split_segment))
    return (
        docs.select(document_key(), ascii_lower(text_or_empty()).alias("text"))
        .select(
            "key",
            sha2("text", 256).alias("text_sha256"),
            regexp_extract_all("text", lit(PHRASE_PATTERN), 0).alias("phrases"),
        )
        .withColumn("ends", F.filter(sequence(lit(1), n_phrases), is_chunk_boundary))
        .select(
            "key", "text_sha256", posexplode_outer(chunks).alias("position", "chunk")
        )
    )


def build_chunk_recipes(
    docs: DataFrame, chunking: ChunkingParams = ChunkingParams()
) -> DataFrame:
    """Build the ordered list of chunk IDs for each distinct document.

    Output columns: ``key, text_sha256, recipe, n_rows``, where ``n_rows`` is the document's input
    row count. A chunk's ID is its ``fingerprint``. On a hash collision, the ID also includes the
    chunk text as ``literal``.
    """
    chunks = split_into_chunks(docs, chunking)
    fingerprint_counts = (
        chunks.select("chunk").distinct().groupBy(chunking.fingerprint()).count()
    )
    collisions = store(fingerprint_counts.filter(col("count") > 1))

    literal = when(col("count").isNotNull(), col("chunk")).alias("literal")
    recipe_entry = struct(
        "position", struct("fingerprint", literal).alias("identifier")
    )
    return (
        lookup(chunks.select("*", chunking.fingerprint()), collisions, "fingerprint")
        .groupBy("key", "text_sha256")
        .agg(
            sort_array(collect_set(recipe_entry))["identifier"].alias("recipe"),
            count_if(col("position") == 0).alias("n_rows"),
        )
    )


def find_exact_duplicates(
    docs: DataFrame, chunking: ChunkingParams = ChunkingParams()
) -> DataFrame:
    """Assign every row of ``docs`` to a group of exact duplicates.

    Output columns: ``doc_id, keep_id, group_size, kept, text_sha256, key``.

    Texts are compared in full after lowercasing ASCII letters; null and empty texts form one
    group. Exactly one row per group is marked ``kept``: the one with the largest ID, with nulls
    sorting lowest. Tied rows, such as duplicate rows, all count towards ``group_size``, but only
    one is kept. Empty input produces empty output.
    """
    recipes = store(build_chunk_recipes(docs, chunking))
    groups = recipes.groupBy("recipe").agg(
        F.max("key").alias("keeper"), F.sum("n_rows").alias("count")
    )
    duplicate_groups = store(groups.filter(col("count") > 1))
    canonical_key = coalesce("keeper", "key")
    return (
        lookup(recipes, duplicate_groups, "recipe", counts=duplicate_groups)
        .withColumn("repeat", explode(sequence(lit(1), "n_rows")))
        .select(
            "key.doc_id",
            canonical_key["doc_id"].alias("keep_id"),
            coalesce("count", lit(1)).alias("group_size"),
            ((canonical_key == col("key")) & (col("repeat") == 1)).alias("kept"),
            "text_sha256",
            "key",
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, chunking: ChunkingParams = ChunkingParams()
) -> DataFrame:
    """Return the rows marked ``kept`` by ``find_exact_duplicates``, with all columns unchanged."""
    return select_documents_by_key(
        docs, find_exact_duplicates(docs, chunking).filter("kept")
    )
