"""Mix sources to target weights using hierarchical token budgets.

The token budget is allocated top-down over a tree of domains, languages and sources. Each node
splits its budget among its children by weight, capped at what each subtree can supply. A source's
shortfall is reallocated to the other sources of its language. Only when those are exhausted does
it go to other languages, and then to other domains.

Each leaf then samples its documents epoch by epoch, each in a seeded order, until it reaches its
budget. Everything is a DataFrame expression; not even the tree is collected to the driver.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from starweave.llm.documents import document_key, select_documents_by_key, text_or_empty
from starweave.llm.tasks import store
from starweave.plans.joins import lookup

LEVELS = ("domain", "lang", "source")

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Seeded sampling hashes are truncated to this many bits so arithmetic on them can't overflow.
SAMPLE_HASH_BITS = 62


@dataclass(frozen=True)
class MixConfig:
    """Target weights and token budget for a data mix.

    ``domains`` maps sources to their domain; all others belong to ``default_domain``. Weights are
    relative among siblings. Unlisted and null names default to weight 1, and weight 0 excludes a
    subtree. The budget is ``token_budget`` if set, otherwise ``budget_share`` times the input token
    count. No document is sampled more than ``max_epochs`` times, even if budget remains.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    default_domain: str = "other"
    token_budget: int | None = None
    budget_share: float = 1.0
    max_epochs: int = 4
    seed: int = 0

    def __post_init__(self):
        values = chain(
            (self.token_budget or 0, self.budget_share, self.max_epochs),
            *(weights.values() for weights in self.weights_by_level()),
        )
        if not all(0 <= value < float("inf") for value in values):
            raise ValueError(
                "Weights, budgets and epochs must be finite and not negative"
            )

    def weights_by_level(self) -> tuple[Mapping[str, float], ...]:
        """Return the weight mappings in the order of ``LEVELS``."""
        return self.domain_weights, self.language_weights, self.source_weights

    def weight(self, path_column: str, level: int) -> Column:
        """Return the weight of the node at the given level of a tree path."""
        return _lookup_or_default(
            col(path_column)[level], self.weights_by_level()[level], 1.0
        )


def mix_sources(
    docs: DataFrame, config: MixConfig, n_tokens: Column | None = None
) -> DataFrame:
    """Return ``doc_id, domain, lang, source, epoch, n_tokens, key`` per sampled document and epoch.

    Tokens are words separated by ASCII whitespace, unless ``n_tokens`` provides a count. Documents
    are never truncated: a leaf stops at the document that reaches its budget, so it overshoots by
    less than that document's length. Null and empty texts have zero tokens and are included if they
    sort before that cutoff. A null language or source is a regular node, and a null id is valid.
    Rows are deduplicated on id, text, language and source, and ties in an epoch's order are broken
    by ascending key. Empty input produces empty output.
    """
    token_counts = store(_with_token_counts(docs, config, n_tokens).distinct())
    leaves = store(
        token_counts.groupBy("leaf").agg(
            count("*").alias("count"), F.sum("n_tokens").alias("supply")
        )
    )
    sampling_plans = leaves.join(
        compute_leaf_budgets(leaves, config), "leaf"
    ).selectExpr(
        "leaf",
        "budget DIV supply AS whole_epochs",
        "budget % supply AS last_tokens",
        f"{1 << SAMPLE_HASH_BITS} DIV ceil(sqrt(count)) AS slot_width",
    )
    sample_hash = xxhash64(lit(config.seed), "whole_epochs", "key")
    hashed = (
        lookup(token_counts, store(sampling_plans), "leaf", "inner", counts=leaves)
        .withColumn("draw", shiftrightunsigned(sample_hash, 64 - SAMPLE_HASH_BITS))
        .withColumn("slot", expr("draw DIV slot_width"))
    )
    whole_epochs = hashed.filter(col("whole_epochs") > 0).withColumn(
        "epoch", explode(sequence(lit(0), col("whole_epochs") - 1))
    )
    partial_epoch = _take_within_token_budget(hashed, leaves).withColumn(
        "epoch", col("whole_epochs")
    )
    return whole_epochs.unionByName(partial_epoch).select(
        "key.doc_id",
        *(col("leaf")[level].alias(name) for level, name in enumerate(LEVELS)),
        col("epoch").cast("int"),
        "n_tokens",
        "key",
    )


def mix_documents(
    docs: DataFrame, config: MixConfig, n_tokens: Column | None = None
) -> DataFrame:
    """Return the full rows of ``docs``, each repeated as often as ``mix_sources`` samples it."""
    return select_documents_by_key(
        docs, mix_sources(docs, config, n_tokens), "lang", "source"
    )


def compute_leaf_budgets(leaves: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the token ``budget`` of each ``leaf`` (a tree path) with a non-zero ``supply``."""
    is_included = (
        least(*(config.weight("leaf", level) for level in range(len(LEVELS)))) > 0
    )
    eligible_leaves = leaves.filter(is_included & (col("supply") > 0))
    default_budget = F.round(F.sum("supply") * config.budget_share)
    budgets = leaves.groupBy(F.slice("leaf", 1, 0).alias("node")).agg(
        coalesce(lit(config.token_budget), default_budget.cast("long")).alias("budget")
    )
    for level in range(len(LEVELS)):
        children = (
            eligible_leaves.groupBy(F.slice("leaf", 1, level + 1).alias("node"))
            .agg((F.sum("supply") * config.max_epochs).alias("capacity"))
            .withColumns(
                {
                    "parent": F.slice("node", 1, level),
                    "weight": config.weight("node", level),
                }
            )
        )
        budgets = _allocate_sibling_budgets(
            children.join(budgets.toDF("parent", "shared"), "parent")
        )
    return budgets.toDF("leaf", "budget")


def _allocate_sibling_budgets(children: DataFrame) -> DataFrame:
    """Return ``node, budget``, splitting each parent's ``shared`` budget by weight up to capacity.

    Sorting by capacity per unit of weight puts the capped children first. They get their full
    capacity, and the others split the remainder. Rounding running totals keeps the sum exact.
    """
    capacity = col("capacity")
    weight = col("weight")
    parent_budget = col("shared")
    by_parent = Window.partitionBy("parent")
    by_ratio = by_parent.orderBy(capacity / weight, "node")

    remaining_weight = F.sum(weight).over(by_parent) - _exclusive_prefix_sum(
        weight, by_ratio
    )
    is_capped = (
        capacity * remaining_weight
        <= (parent_budget - _exclusive_prefix_sum(capacity, by_ratio)) * weight
    )
    weighted = children.withColumn(
        "open_weight", when(is_capped, 0.0).otherwise(weight)
    )

    uncapped_weight = col("open_weight")
    remainder = parent_budget - F.sum(
        when(uncapped_weight == 0, capacity).otherwise(0)
    ).over(by_parent)
    rate = try_divide(remainder, F.sum(uncapped_weight).over(by_parent))
    prefix_weight = _exclusive_prefix_sum(uncapped_weight, by_ratio)
    share = (
        F.round((prefix_weight + uncapped_weight) * rate)
        - F.round(prefix_weight * rate)
    ).cast("long")
    budget = when(uncapped_weight == 0, capacity).otherwise(least(share, capacity))
    return weighted.select("node", budget.alias("budget"))


def _take_within_token_budget(docs: DataFrame, leaves: DataFrame) -> DataFrame:
    """Select the documents that start within their leaf's ``last_tokens`` when ordered by ``draw``.

    To avoid sorting a whole leaf, its n documents are bucketed into about sqrt(n) hash ranges
    (slots). Per-slot token totals locate the cutoff, and only the slot containing it is sorted.
    """
    n_tokens, slot = col("n_tokens"), col("slot")
    by_slot = Window.partitionBy("leaf").orderBy(slot)
    cutoffs = (
        docs.groupBy("leaf", "last_tokens", slot)
        .agg(F.sum(n_tokens).alias("n_tokens"))
        .withColumn(
            "room", col("last_tokens") - _exclusive_prefix_sum(n_tokens, by_slot)
        )
        .filter(col("room").between(1, n_tokens))
        .select("leaf", slot.alias("last_slot"), "room")
    )
    joined = lookup(docs, store(cutoffs), "leaf", "inner", counts=leaves)
    by_hash = Window.partitionBy("leaf").orderBy("draw", "key")
    last_slot_docs = (
        joined.filter(slot == col("last_slot"))
        .withColumn("room", col("room") - _exclusive_prefix_sum(n_tokens, by_hash))
        .filter(col("room") > 0)
    )
    return (
        joined.filter(slot < col("last_slot"))
        .unionByName(last_slot_docs)
        .select(docs.columns)
    )


def _with_token_counts(
    docs: DataFrame, config: MixConfig, n_tokens: Column | None
) -> DataFrame:
    if n_tokens is None:
        n_tokens = regexp_count(text_or_empty(), lit(WORD_PATTERN))
    lang = col("lang").cast("string")
    source = col("source").cast("string")
    return docs.select(
        document_key("lang", "source"),
        array(
            _lookup_or_default(source, config.domains, config.default_domain),
            lang,
            source,
        ).alias("leaf"),
        greatest(n_tokens.cast("long"), lit(0)).alias("n_tokens"),
    )


def _lookup_or_default(
    key: Column, mapping: Mapping[str, object], default: object
) -> Column:
    if not mapping:
        return lit(default)
    map_column = create_map(*map(lit, chain.from_iterable(mapping.items())))
    return coalesce(try_element_at(map_column, key), lit(default))


def _exclusive_prefix_sum(value: Column, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(value).over(preceding_rows), lit(0))
