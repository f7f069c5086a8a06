"""Store a corpus as token ids in binary shards, each a wavelet matrix in one compressed file.

A corpus folder contains ``shards/*.wm.zst`` and a Parquet ``manifest``. The manifest is written
last, and unlisted files are ignored. A shard file is one Zstandard frame of little-endian data:

    header      magic, document count, token count
    documents   per document: id, null flag for the id, token count
    planes      the words of the wavelet matrix, most significant bit first
"""

import struct
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from starweave import filesystem
from starweave.llm import ragged
from starweave.llm.documents import text_bytes
from starweave.llm.files import create_file, read_file
from starweave.llm.tasks import Batches, map_batches, store
from starweave.llm.tokenizing import BATCH_BYTES, TOKEN_ID_DTYPE, Vocabulary
from starweave.llm.wavelet import WaveletMatrix
from starweave.session import shuffle_partitions

MAGIC = b"WAVELET1"
HEADER = struct.Struct("<8sqq")
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<i8")])

# Output batch sizes for shard readers, in tokens and in occurrences of a token.
TOKENS_PER_BATCH = 1 << 20
OCCURRENCES_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class Shard:
    """A contiguous range of complete ``documents`` and the ``matrix`` of their token ids."""

    documents: np.ndarray
    matrix: WaveletMatrix

    def to_bytes(self) -> bytes:
        """Serialize and compress the shard."""
        header = HEADER.pack(MAGIC, len(self.documents), self.matrix.size)
        content = b"".join(
            [header, self.documents.tobytes(), self.matrix.words.tobytes()]
        )
        return zstandard.ZstdCompressor(level=1, write_checksum=True).compress(content)

    @classmethod
    def from_bytes(cls, compressed: bytes) -> "Shard":
        """Deserialize a shard, raising an error if the data is corrupt."""
        content = memoryview(zstandard.decompress(compressed))
        magic, n_documents, n_tokens = HEADER.unpack_from(content)
        if magic != MAGIC:
            raise ValueError("Not a token shard")
        documents = np.frombuffer(content, DOCUMENT_DTYPE, n_documents, HEADER.size)
        planes = memoryview(bytes(content[HEADER.size + documents.nbytes :]))
        return cls(documents, WaveletMatrix.from_bytes(planes, n_tokens))

    def doc_ids(self) -> pa.Array:
        """Return the document ids as a nullable array."""
        return pa.array(
            self.documents["doc_id"].copy(), mask=self.documents["is_null"].copy()
        )

    def offsets(self) -> np.ndarray:
        """Return each document's start offset in the shard, followed by the total token count."""
        return ragged.lengths_to_offsets(self.documents["n_tokens"])


@dataclass(frozen=True)
class TokenCorpus:
    """A persisted corpus. Positions are global token offsets, with documents ordered by id."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        vocabulary: Vocabulary,
        shard_tokens: int = 1 << 22,
    ) -> "TokenCorpus":
        """Tokenize the documents and write them to a new folder in ascending ``doc_id`` order.

        Documents are never split: a shard holds at most ``shard_tokens``, or one longer document.
        A null or empty text encodes to just the end id. Every row is written: null ids sort first,
        and rows with the same id are ordered by text hash. A corpus may be empty.
        """
        corpus = cls(docs.sparkSession, folder)
        if filesystem.exists(corpus.spark, f"{folder}/manifest"):
            raise FileExistsError(f"{folder} already holds a corpus")
        texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
        sorted_texts = texts.orderBy("doc_id", xxhash64("text"))
        schema = "task int, file string, n_documents bigint, n_tokens bigint"
        shard_metadata = map_batches(
            sorted_texts,
            _write_shards,
            schema,
            corpus._shards_uri(),
            vocabulary,
            shard_tokens,
        )
        _with_start_offsets(store(shard_metadata)).write.parquet(f"{folder}/manifest")
        return corpus

    def manifest(self) -> DataFrame:
        """Return ``file, n_documents, n_tokens, start`` for each shard."""
        return self.spark.read.parquet(f"{self.folder}/manifest")

    def documents(self) -> DataFrame:
        """Return ``doc_id, start, n_tokens, ids``, with ``ids`` packed as little-endian uint32."""
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return self._map_shards(self.manifest(), _decode_shard, schema)

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return ``position, token`` for ``[start, stop)``, reading only overlapping shards."""
        shard_start = col("start")
        overlapping = self.manifest().filter(
            (shard_start < stop) & (shard_start + col("n_tokens") > start)
        )
        return self._map_shards(
            overlapping, _read_token_range, "position bigint, token bigint", start, stop
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return ``token, count`` for ``tokens`` via rank queries; no rows for an empty corpus."""
        schema = "token bigint, count bigint"
        shard_counts = self._map_shards(
            self.manifest(), _count_occurrences, schema, sorted(set(tokens))
        )
        return shard_counts.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return ``position, doc_id, offset`` per occurrence of ``token`` via select queries."""
        schema = "position bigint, doc_id bigint, offset bigint"
        return self._map_shards(self.manifest(), _locate_occurrences, schema, token)

    def _shards_uri(self) -> str:
        return filesystem.get_qualified_uri(self.spark, f"{self.folder}/shards")

    def _map_shards(
        self, manifest: DataFrame, func: Callable, schema: str, *args
    ) -> DataFrame:
        """Run ``func(shard, start, *args)`` on each shard in ``manifest``, serially per task."""
        uri = self._shards_uri()

        def process_partition(batches: Batches) -> Batches:
            for batch in batches:
                for entry in batch.to_pylist():
                    shard = Shard.from_bytes(read_file(f"{uri}/{entry['file']}"))
                    yield from func(shard, entry["start"], *args)

        n_tasks = min(max(manifest.count(), 1), shuffle_partitions(self.spark))
        return map_batches(
            manifest.select("file", "start").repartition(n_tasks),
            process_partition,
            schema,
        )


def _with_start_offsets(shards: DataFrame) -> DataFrame:
    """Add each shard's global start offset, using prefix sums within and across tasks."""
    n_tokens = col("n_tokens")
    task_totals = shards.groupBy("task").agg(F.sum(n_tokens).alias("n_tokens"))
    task_offset = F.sum(n_tokens).over(Window.orderBy("task")) - n_tokens
    offset_in_task = (
        F.sum(n_tokens).over(Window.partitionBy("task").orderBy("file")) - n_tokens
    )
    return shards.join(
        task_totals.select("task", task_offset.alias("before")), "task"
    ).select(
        "file",
        "n_documents",
        "n_tokens",
        (col("before") + offset_in_task).alias("start"),
    )


def _write_shards(
    batches: Batches, uri: str, vocabulary: Vocabulary, shard_tokens: int
) -> Batches:
    partition_id = TaskContext.get().partitionId()
    for shard_index, (documents, ids) in enumerate(
        _fill_shards(batches, vocabulary, shard_tokens)
    ):
        filename = f"{partition_id:07}-{shard_index:07}.wm.zst"
        with create_file(f"{uri}/{filename}") as stream:
            stream.write(Shard(documents, WaveletMatrix.of(ids)).to_bytes())
        counts = {"n_documents": [len(documents)], "n_tokens": [len(ids)]}
        yield pa.record_batch(
            {"task": pa.array([partition_id], pa.int32()), "file": [filename], **counts}
        )


def _fill_shards(
    batches: Batches, vocabulary: Vocabulary, shard_tokens: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokenize the batches and yield the document metadata and token ids for each shard."""
    documents = np.empty(0, DOCUMENT_DTYPE)
    ids = np.empty(0, TOKEN_ID_DTYPE)
    for batch in ragged.split_batches_by_bytes(batches, "text", BATCH_BYTES):
        batch_docs = np.empty(len(batch), DOCUMENT_DTYPE)
        batch_docs["doc_id"] = batch["doc_id"].fill_null(0)
        batch_docs["is_null"] = batch["doc_id"].is_null()
        batch_token_ids, batch_docs["n_tokens"] = vocabulary.encode(batch["text"])
        documents = np.concatenate([documents, batch_docs])
        ids = np.concatenate([ids, batch_token_ids])
        offsets = ragged.lengths_to_offsets(documents["n_tokens"])
        *full_chunks, last_chunk = ragged.slice_by_size(
            documents["n_tokens"], shard_tokens
        )
        for chunk in full_chunks:
            yield documents[chunk], ids[offsets[chunk.start] : offsets[chunk.stop]]
        documents = documents[last_chunk]
        ids = ids[offsets[last_chunk.start] :]
    if len(documents):
        yield documents, ids


def _decode_shard(shard: Shard, start: int) -> Batches:
    ids = shard.matrix.decode()
    offsets = shard.offsets()
    doc_ids = shard.doc_ids()
    for chunk in ragged.slice_by_size(np.diff(offsets), TOKENS_PER_BATCH):
        bounds = offsets[chunk.start : chunk.stop + 1]
        batch_token_ids = ids[bounds[0] : bounds[-1]].astype(TOKEN_ID_DTYPE)
        yield pa.record_batch(
            {
                "doc_id": doc_ids[chunk],
                "start": start + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": ragged.pack_binary(batch_token_ids, bounds - bounds[0]),
            }
        )


def _read_token_range(shard: Shard, shard_start: int, start: int, stop: int) -> Batches:
    stop = min(stop, shard_start + shard.matrix.size)
    for batch_start in range(max(start, shard_start), stop, OCCURRENCES_PER_BATCH):
        positions = np.arange(
            batch_start, min(batch_start + OCCURRENCES_PER_BATCH, stop)
        )
        tokens = shard.matrix.access(positions - shard_start)
        yield pa.record_batch({"position": positions, "token": tokens})


def _count_occurrences(shard: Shard, _start: int, tokens: list[int]) -> Batches:
    counts = np.array([shard.matrix.count(token) for token in tokens], np.int64)
    yield pa.record_batch({"token": np.array(tokens, np.int64), "count": counts})


def _locate_occurrences(shard: Shard, start: int, token: int) -> Batches:
    offsets = shard.offsets()
    doc_ids = shard.doc_ids()
    count = shard.matrix.count(token)
    for batch_start in range(0, count, OCCURRENCES_PER_BATCH):
        occurrence_indices = np.arange(
            batch_start, min(batch_start + OCCURRENCES_PER_BATCH, count)
        )
        positions = shard.matrix.select(token, occurrence_indices)
        doc_indices = np.searchsorted(offsets, positions, "right") - 1
        yield pa.record_batch(
            {
                "position": start + positions,
                "doc_id": doc_ids.take(doc_indices),
                "offset": positions - offsets[doc_indices],
            }
        )
