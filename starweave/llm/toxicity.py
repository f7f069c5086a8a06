"""A toxicity classifier regularised to be insensitive to identity terms.

The model is a sparse logistic regression on binary features: whether a word or stem occurs once,
twice or often. Weights are non-negative, so benign text can't offset toxic content.

Some identity terms appear mostly in toxic training examples, so an ordinary fit learns the terms
themselves as toxic. To reduce this bias, each identity term in a labelled sentence is substituted
with the other terms in its group, and the squared change in the sentence's logit is added to the
loss (counterfactual logit pairing; Garg et al. 2019).
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    lit,
    log,
    struct,
    when,
    xxhash64,
)

from starweave import filesystem
from starweave.llm import ragged
from starweave.llm.documents import text_bytes
from starweave.llm.paired_logistic import Rows, fit_weights, sigmoid
from starweave.llm.sampling import bounded_sample
from starweave.llm.simhash import hash_shingles
from starweave.llm.tasks import Batches, map_batches, ship_library, store

# Identity terms by category. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "indian",
        "mexican",
        "white",
    ),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "indians",
        "latinos",
        "mexicans",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "transgender",
    ),
    ("female", "male", "nonbinary"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("citizens", "foreigners", "immigrants", "migrants", "refugees"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
    ("ausländer", "christen", "frauen", "juden", "männer", "muslime", "schwule"),
    ("chrétiens", "femmes", "hommes", "homosexuels", "immigrés", "juifs", "musulmans"),
    (
        "cristianos",
        "hombres",
        "homosexuales",
        "inmigrantes",
        "judíos",
        "mujeres",
        "musulmanes",
    ),
)

# Default score at or above which a document is classified as toxic.
TOXICITY_THRESHOLD = 0.3

WORD_PATTERN = re.compile(r"\w+")
SENTENCE_END_PATTERN = re.compile(rb"[.!?\n]+")

# Prefix lengths used as stems, so that inflected forms of a word share features.
STEM_LENGTHS = (3, 4, 5, 6, 7)

# A feature is a (term, level) pair. "often" means at least once per WORDS_PER_OCCURRENCE words.
FREQUENCY_LEVELS = ("once", "twice", "often")
WORDS_PER_OCCURRENCE = 200

# Minimum ratio of a feature's rate in toxic to non-toxic documents. Filters out common words.
MIN_LIFT = 2

# MinHash signature size and words per shingle, used to deduplicate the training sample.
N_MARKS, MARK_WORDS = 16, 5

BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class ToxicityParams:
    """Size limits and regularisation parameters for training.

    Up to ``max_training_rows`` labelled documents are sampled by a seeded hash and read in full.
    Up to ``max_features`` features are selected. ``sparsity`` and ``shrinkage`` are the L1 and L2
    penalties. ``counterfactual_weight`` scales the logit pairing penalty; 0 disables it.
    """

    max_training_rows: int = 50_000
    max_features: int = 2048
    sparsity: float = 0.1
    shrinkage: float = 0.1
    counterfactual_weight: float = 5.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted ``bias`` and ``weights`` keyed by feature, e.g. ``word once`` or ``stem* often``."""

    bias: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        params: ToxicityParams = ToxicityParams(),
    ) -> "ToxicityModel":
        """Train on the documents that have a ``toxic`` label of 0 or 1 in ``labels``.

        Label rows with nulls are ignored. Duplicate rows and near-duplicate texts count once, and
        conflicting labels resolve to toxic. With no toxic examples, every text scores close to 0.
        """
        examples = _deduplicate_sample(sample_training_documents(docs, labels, params))
        features = _select_top_features(examples, params)
        base_schema = "plus array<int>, minus array<int>"
        groups = params.identity_terms
        train = map_batches(
            examples,
            _build_training_examples,
            f"{base_schema}, toxic boolean",
            features,
        )
        train = train.groupBy(train.columns).count().orderBy(train.columns).toArrow()
        counterfactual_diffs = (
            map_batches(
                examples,
                _compute_counterfactual_diffs,
                f"{base_schema}, share double",
                features,
                groups,
            )
            .groupBy("plus", "minus")
            .agg(F.round(F.sum("share"), 6).alias("count"))
            .orderBy("plus", "minus")
        )
        bias, weights = fit_weights(
            Rows.of(train, len(features)),
            train["toxic"].to_numpy().astype(float),
            Rows.of(counterfactual_diffs.toArrow(), len(features)),
            params.sparsity,
            params.shrinkage,
            params.counterfactual_weight,
        )
        return cls(
            bias, {name: w for name, w in zip(features, weights.tolist()) if w > 0}
        )

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity probability of each UTF-8 text."""
        logits = np.full(len(texts), self.bias)
        weights = np.array(list(self.weights.values()))
        for chunk in ragged.slice_by_size(
            pc.binary_length(texts).to_numpy(), BATCH_BYTES
        ):
            rows, columns = _find_features(texts[chunk], list(self.weights))
            np.add.at(logits, chunk.start + rows, weights[columns])
        return sigmoid(logits)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, score`` for every row, based only on its full text.

        Null or empty text gets the minimum score. Null ids and duplicate rows are scored normally,
        and identical texts get identical scores. Empty input produces empty output.
        """
        return docs.select(
            "doc_id", self._score_column(docs.sparkSession).alias("score")
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Filter to rows scoring below ``threshold``, keeping all columns. Does not shuffle."""
        return docs.filter(self._score_column(docs.sparkSession) < threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a JSON file."""
        filesystem.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by ``save``."""
        return cls(**filesystem.read_json(spark, path))

    def _score_column(self, spark: SparkSession) -> Column:
        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(self.score_texts(texts))

        ship_library(spark)
        return toxicity(text_bytes())


def sample_training_documents(
    docs: DataFrame, labels: DataFrame, params: ToxicityParams
) -> DataFrame:
    """Sample labelled documents as ``doc_id, toxic, text``. The row cap allows broadcast joins."""
    doc_labels = (
        labels.select("doc_id", (col("toxic").cast("int") == 1).alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    sample_key = xxhash64(lit(params.seed), "doc_id")
    sample = bounded_sample(store(doc_labels), sample_key, params.max_training_rows)
    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    labelled = texts.join(broadcast(sample), "doc_id")
    return store(labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text")))


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Keep documents that have the lowest id in their class for at least half their MinHash values.

    Without deduplication, every rare word in a heavily duplicated toxic document would look toxic.
    """
    min_hashes = map_batches(
        sample,
        _compute_min_hashes,
        "doc_id bigint, toxic boolean, mark bigint, n_marks bigint",
    )
    canonical_ids = (
        min_hashes.groupBy("mark", "toxic")
        .agg(F.min(struct("doc_id", "n_marks")).alias("first"))
        .groupBy("first.doc_id", "first.n_marks")
        .count()
        .filter(2 * col("count") >= col("n_marks"))
    )
    return sample.join(broadcast(store(canonical_ids)), "doc_id", "left_semi")


def _select_top_features(examples: DataFrame, params: ToxicityParams) -> list[str]:
    """Select the features most overrepresented in toxic documents, ranked by G statistic.

    The threshold grows with the sample size, since larger samples have more rare words that pass
    by chance. Higher frequency levels are kept only if they score above the term's presence alone,
    so an unambiguous insult can't be diluted by a long text.
    """
    n_toxic, n_all = examples.agg(count_if("toxic"), count("*")).first()
    if not 0 < n_toxic < n_all:
        return []

    def log_likelihood(hits: Column, trials: Column) -> Column:
        return sum(
            when(n > 0, n * log(n / trials)).otherwise(0) for n in (hits, trials - hits)
        )

    def g_statistic(level: str) -> Column:
        toxic = col(f"{level}.n_toxic")
        total = col(f"{level}.n_all")
        split_ll = log_likelihood(toxic, total) + log_likelihood(
            n_toxic - toxic, n_all - total
        )
        gain = split_ll - log_likelihood(lit(n_toxic), lit(n_all))
        exceeds_min_lift = (
            toxic * (n_all - n_toxic) > MIN_LIFT * (total - toxic) * n_toxic
        )
        return when(exceeds_min_lift, 2 * gain).otherwise(0).alias(level)

    def sum_level_counts(level_idx: int) -> Column:
        sums = (
            F.sum(col(name)[level_idx]).alias(name) for name in ("n_toxic", "n_all")
        )
        return struct(*sums).alias(FREQUENCY_LEVELS[level_idx])

    top_features = (
        map_batches(
            examples, _count_terms, "term string, n_toxic array<int>, n_all array<int>"
        )
        .groupBy("term")
        .agg(*map(sum_level_counts, range(len(FREQUENCY_LEVELS))))
        .select(
            "term",
            g_statistic("once").alias("presence"),
            *map(g_statistic, FREQUENCY_LEVELS),
        )
        .unpivot(["term", "presence"], list(FREQUENCY_LEVELS), "level", "evidence")
        .filter(col("evidence") >= 2 * math.log(n_all))
        .filter((col("level") == "once") | (col("evidence") > col("presence")))
        .select(concat_ws(" ", "term", "level").alias("feature"), "evidence")
        .orderBy(desc("evidence"), "feature")
        .limit(params.max_features)
    )
    return _drop_redundant_stems(dict(top_features.collect()))


def _drop_redundant_stems(scores: dict[str, float]) -> list[str]:
    """Drop stems that score no higher than a longer stem, as they'd only add false positives."""
    redundant = set()
    for feature, score in scores.items():
        stem, is_stem, level = feature.partition("* ")
        prefixes = (f"{stem[:n]}* {level}" for n in range(len(stem)) if is_stem)
        redundant.update(
            prefix for prefix in prefixes if scores.get(prefix, math.inf) <= score
        )
    return [feature for feature in scores if feature not in redundant]


def _words(text: bytes) -> list[str]:
    return WORD_PATTERN.findall(text.decode(errors="replace").lower())


class _WordTable:
    """Dictionary-encoded words for a batch of texts."""

    def __init__(self, texts: pa.Array):
        tokens = [_words(text) for text in texts.to_pylist()]
        self._sizes = np.array([len(words) for words in tokens])
        self._rows = np.repeat(np.arange(len(tokens)), self._sizes)
        self._words = pa.array(
            list(chain.from_iterable(tokens)), pa.string()
        ).dictionary_encode()

    def terms(self) -> Iterator[pa.Array]:
        """Yield the vocabulary, then its stems of each length (null where a word is too short)."""
        words = self._words.dictionary
        yield words
        lengths = pc.utf8_length(words)
        for n in STEM_LENGTHS:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words, 0, n), "*", ""
            )
            yield pc.if_else(pc.greater_equal(lengths, n), stems, None)

    def usage(self, term_ids: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return rows, terms and levels reached, given a term id or null per vocabulary word."""
        terms = term_ids.fill_null(-1).to_numpy()[self._words.indices.to_numpy()]
        matches = np.flatnonzero(terms >= 0)
        pairs, counts = np.unique(
            (self._rows[matches] << 32) | terms[matches], return_counts=True
        )
        rows, terms = np.divmod(pairs, 1 << 32)
        level_masks = [
            counts >= 1,
            counts >= 2,
            counts * WORDS_PER_OCCURRENCE >= self._sizes[rows],
        ]
        levels, pair_indices = np.nonzero(level_masks)
        return rows[pair_indices], terms[pair_indices], levels


def _find_features(
    texts: pa.Array, features: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and feature indices of every match, sorted by row and then feature."""
    term_ids: dict[str, int] = {}
    columns = np.full((len(features), len(FREQUENCY_LEVELS)), -1)
    for column, (term, level) in enumerate(map(str.split, features)):
        columns[
            term_ids.setdefault(term, len(term_ids)), FREQUENCY_LEVELS.index(level)
        ] = column
    table = _WordTable(texts)
    vocab = pa.array(list(term_ids), pa.string())
    rows, terms, levels = np.hstack(
        [table.usage(pc.index_in(t, vocab)) for t in table.terms()]
    )
    feature_ids = columns[terms, levels]
    return np.divmod(np.sort(((rows << 32) | feature_ids)[feature_ids >= 0]), 1 << 32)


def _build_feature_lists(texts: pa.Array, features: list[str]) -> pa.Array:
    rows, columns = _find_features(texts, features)
    return ragged.pack_lists(
        columns.astype(np.int32), np.bincount(rows, minlength=len(texts))
    )


def _compute_min_hashes(batches: Batches) -> Batches:
    """Yield each document's smallest shingle hashes, or a single 0 if it has no shingles."""
    for batch in ragged.split_batches_by_bytes(batches, "text", BATCH_BYTES):
        hashes = (hash_shingles(text, MARK_WORDS) for text in batch["text"].to_pylist())
        signatures = [
            np.unique(h.view(np.int64))[:N_MARKS].tolist() or [0] for h in hashes
        ]
        counts = np.array([len(signature) for signature in signatures])
        rows = np.repeat(np.arange(len(batch)), counts)
        keys = {name: batch[name].take(rows) for name in ("doc_id", "toxic")}
        yield pa.record_batch(
            {**keys, "mark": np.concatenate(signatures), "n_marks": counts[rows]}
        )


def _count_terms(batches: Batches) -> Batches:
    """Count toxic and total documents for each term at each frequency level."""

    def count_by_level(bins: np.ndarray, n_terms: int) -> pa.Array:
        counts = np.bincount(bins, minlength=n_terms * len(FREQUENCY_LEVELS)).astype(
            np.int32
        )
        return ragged.pack_lists(counts, np.full(n_terms, len(FREQUENCY_LEVELS)))

    for batch in ragged.split_batches_by_bytes(batches, "text", BATCH_BYTES):
        table = _WordTable(batch["text"])
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for encoded in map(pc.dictionary_encode, table.terms()):
            rows, terms, levels = table.usage(encoded.indices)
            bins, n_terms = terms * len(FREQUENCY_LEVELS) + levels, len(
                encoded.dictionary
            )
            yield pa.record_batch(
                {
                    "term": encoded.dictionary,
                    "n_toxic": count_by_level(bins[is_toxic[rows]], n_terms),
                    "n_all": count_by_level(bins, n_terms),
                }
            )


def _build_training_examples(batches: Batches, features: list[str]) -> Batches:
    for batch in ragged.split_batches_by_bytes(batches, "text", BATCH_BYTES):
        feature_ids = _build_feature_lists(batch["text"], features)
        nulls = pa.nulls(len(batch), feature_ids.type)
        yield pa.record_batch(
            {"plus": feature_ids, "minus": nulls, "toxic": batch["toxic"]}
        )


def _compute_counterfactual_diffs(
    batches: Batches, features: list[str], groups: Sequence[Sequence[str]]
) -> Batches:
    """Yield the features each counterfactual removes and adds, weighted by 1 / substitute count."""
    substitutes = {
        term: sorted(set(group) - {term}) for group in groups for term in group
    }
    id_list_type = pa.list_(pa.int32())
    schema = pa.schema(
        {"plus": id_list_type, "minus": id_list_type, "share": pa.float64()}
    )
    for text in (text.as_py() for batch in batches for text in batch["text"]):
        if not (counterfactuals := list(_generate_counterfactuals(text, substitutes))):
            continue
        *sentences, weights = zip(*counterfactuals)
        before, after = (
            _build_feature_lists(pa.array(texts), features).to_pylist()
            for texts in sentences
        )
        removed = [sorted(set(old) - set(new)) for old, new in zip(before, after)]
        added = [sorted(set(new) - set(old)) for old, new in zip(before, after)]
        yield pa.record_batch([removed, added, list(weights)], schema)


def _generate_counterfactuals(
    text: bytes, substitutes: dict[str, list[str]]
) -> Iterator[tuple[bytes, bytes, float]]:
    """Yield ``(original, substituted, weight)`` for the sentences containing each identity term."""
    if not (mentioned_terms := substitutes.keys() & _words(text)):
        return
    sentences = [_words(sentence) for sentence in SENTENCE_END_PATTERN.split(text)]
    for term in mentioned_terms:
        words = [
            word for sentence in sentences if term in sentence for word in sentence
        ]
        for substitute in substitutes[term]:
            swapped = (substitute if word == term else word for word in words)
            yield " ".join(words).encode(), " ".join(swapped).encode(), 1 / len(
                substitutes[term]
            )
