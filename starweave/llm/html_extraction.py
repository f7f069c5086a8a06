"""Main text extraction (boilerplate removal) for web pages using sequence labelling.

A page is represented as a sequence of leaf blocks, each encoded as a vector of tag path and hashed
word features. A bidirectional LSTM classifies each block in the context of the whole page
(Leonhardt, Anand and Khosla 2020). No manual labels are needed: the model trains on a bounded
sample of the crawl, weakly labelled where the markup is unambiguous, and on synthetic layouts
generated from that sample's words.
"""

import math
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from starweave import filesystem
from starweave.llm import ragged
from starweave.llm.documents import text_bytes
from starweave.llm.html_blocks import parse_blocks
from starweave.llm.html_features import (
    N_FEATURES,
    build_block_features,
    infer_weak_labels,
)
from starweave.llm.html_layouts import generate_labelled_layout, extract_layout_words
from starweave.llm.lstm import BiLSTM, TrainingParams
from starweave.llm.sampling import bounded_sample
from starweave.llm.tasks import Batches, map_batches

BATCH_BYTES = 2 << 20

# Number of blocks per training window. Inference always processes the full page.
WINDOW_BLOCKS = 128


@dataclass(frozen=True)
class LabellerParams:
    """Training parameters, including limits on sampled pages, synthetic layouts and windows."""

    max_pages: int = 400
    n_layouts: int = 3000
    max_windows: int = 4000
    training: TrainingParams = TrainingParams()
    seed: int = 0


@dataclass(frozen=True)
class BlockLabeller:
    """Classifier that labels blocks as main text or boilerplate using a trained ``network``."""

    network: BiLSTM

    @classmethod
    def fit(
        cls, pages: DataFrame, params: LabellerParams = LabellerParams()
    ) -> "BlockLabeller":
        """Train on a sample of the ``html`` column. The result is independent of partitioning."""
        html_df = pages.select(text_bytes("html").alias("html"), "page_id", "url")
        sample_hash = xxhash64(lit(params.seed), "page_id", "url")
        sample = bounded_sample(html_df, sample_hash, params.max_pages)
        n_sampled = max(sample.count(), 1)
        n_partitions = min(
            pages.sparkSession.sparkContext.defaultParallelism, n_sampled
        )
        windows = map_batches(
            sample.select(
                "html", xxhash64(sample_hash, "html").alias("draw")
            ).repartition(n_partitions),
            _generate_training_windows,
            "vectors binary, labels binary",
            math.ceil(params.n_layouts / n_sampled),
        )
        examples = (
            windows.orderBy(xxhash64("vectors")).limit(params.max_windows).collect()
        )

        rng = np.random.default_rng(params.seed)
        network = BiLSTM.untrained(N_FEATURES, params.training, rng)
        network.train(
            [_decompress_vectors(row.vectors) for row in examples],
            [np.frombuffer(row.labels, np.int8) for row in examples],
            params.training,
            rng,
        )
        return cls(network)

    def main_texts(self, pages: list[str]) -> list[str]:
        """Return each page's main text blocks in document order, joined by blank lines."""
        parsed_pages = [parse_blocks(html) for html in pages]
        page_probs = self.network.probabilities(
            [build_block_features(*page) for page in parsed_pages]
        )
        return [
            "\n\n".join(
                block.text for block, is_main in zip(blocks, probs >= 0.5) if is_main
            )
            for (blocks, _), probs in zip(parsed_pages, page_probs)
        ]

    def extract(self, pages: DataFrame) -> DataFrame:
        """Extract the main text of every row without a shuffle.

        Output columns: ``page_id, url, text``.

        The text is empty if the HTML is null, empty or has no main text. Pages are processed in
        full, regardless of length or malformed markup. Null IDs and URLs pass through, duplicate
        rows get identical results, and blocks with a probability of at least 0.5 are kept. Empty
        input produces empty output.
        """
        html_df = pages.select(
            col("page_id").cast("long"),
            col("url").cast("string"),
            text_bytes("html").alias("html"),
        )
        return map_batches(
            html_df,
            _extract_text_batches,
            "page_id bigint, url string, text string",
            self,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model weights to a JSON file."""
        weights = {name: value.tolist() for name, value in self.network.weights.items()}
        filesystem.write_json(spark, path, weights)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BlockLabeller":
        """Load a labeller from a file written by ``save``."""
        weights = filesystem.read_json(spark, path)
        return cls(
            BiLSTM(
                {name: np.array(value, np.float32) for name, value in weights.items()}
            )
        )


def _decode_html(html_bytes: pa.Array) -> list[str]:
    return [
        html.decode("utf-8-sig", errors="replace") for html in html_bytes.to_pylist()
    ]


def _compress_vectors(vectors: np.ndarray) -> bytes:
    return zlib.compress(vectors.tobytes(), 1)


def _decompress_vectors(compressed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(compressed), np.float32).reshape(
        -1, N_FEATURES
    )


def _generate_training_windows(batches: Batches, layouts_per_page: int) -> Batches:
    for batch in batches:
        for html, page_seed in zip(
            _decode_html(batch["html"]), batch["draw"].to_pylist()
        ):
            page = parse_blocks(html)
            words = extract_layout_words(page[0])
            seeds = (f"{page_seed} {i}" for i in range(layouts_per_page))
            layouts = (generate_labelled_layout(words, seed) for seed in seeds)
            vectors, labels = [], []
            for blocks, elements, targets in [
                (*page, infer_weak_labels(*page)),
                *layouts,
            ]:
                features = build_block_features(blocks, elements)
                for start in range(0, len(blocks), WINDOW_BLOCKS):
                    vectors.append(
                        _compress_vectors(features[start : start + WINDOW_BLOCKS])
                    )
                    labels.append(
                        np.array(
                            targets[start : start + WINDOW_BLOCKS], np.int8
                        ).tobytes()
                    )
            columns = [pa.array(column, pa.binary()) for column in (vectors, labels)]
            yield pa.record_batch(columns, names=["vectors", "labels"])


def _extract_text_batches(batches: Batches, labeller: BlockLabeller) -> Batches:
    for batch in ragged.split_batches_by_bytes(batches, "html", BATCH_BYTES):
        texts = pa.array(labeller.main_texts(_decode_html(batch["html"])), pa.string())
        yield pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"], "text": texts}
        )
