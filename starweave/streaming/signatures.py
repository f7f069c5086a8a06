"""MinHash signatures updated incrementally from the rating feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, least, lit, size, zip_with
from pyspark.sql.streaming import StreamingQuery

from starweave.functions.validity import has_ids
from starweave.operators.lsh import RankHasher
from starweave.plans.joins import lookup
from starweave.plans.scratch import materialize
from starweave.schema import FEED_SCHEMA
from starweave.sources.sinks import write_table
from starweave.sources.store import StoredTable
from starweave.streaming.batches import process_batches


class IncrementalSignatures:
    """Maintains each business's MinHash signature as new users rate it.

    The element-wise minimum is idempotent and order-independent, so the query is stateless. User
    ranks are fixed by the initial ratings; events from unknown users are stored in ``unranked``
    until the next rebuild.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.table = StoredTable(
            spark,
            f"{folder}/signatures",
            "business_id string, signature array<bigint>, starting array<bigint>, touched boolean",
            ["business_id"],
        )
        self.unranked = StoredTable(
            spark, f"{folder}/unranked", FEED_SCHEMA, ["event_id"]
        )
        self._ranks_path = f"{folder}/user_ranks"
        self._hashes_path = f"{folder}/hashes.json"

    def prepare(self, ratings: DataFrame) -> None:
        """Save the user ranks, hash parameters and initial signatures, unless the table exists."""
        if self.table.exists():
            return
        hasher = RankHasher.of(ratings)
        write_table(hasher.ranks, self._ranks_path)
        hasher.save_parameters(self._hashes_path)
        initial_cols = {"starting": col("signature"), "touched": lit(False)}
        self.table.create(hasher.signatures(ratings).withColumns(initial_cols))

    def follow(
        self, events: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Update the signatures from events that have both ids, regardless of ``stars``."""
        hasher = RankHasher.load(self.spark, self._ranks_path, self._hashes_path)
        update_fn = partial(self._update, hasher)
        events_with_ids = events.filter(has_ids())
        return [
            process_batches(
                events_with_ids, update_fn, f"{self.folder}/checkpoints", interval
            )
        ]

    def changed(self) -> DataFrame:
        """Return upserted signatures; ``n_changed`` counts values changed since initialization."""
        changed_values = F.filter(
            "signature", lambda value, i: ~value.eqNullSafe(get("starting", i))
        )
        updated = self.table.read().filter("touched")
        return updated.select(
            "business_id", "signature", size(changed_values).alias("n_changed")
        )

    def _update(self, hasher: RankHasher, events: DataFrame, batch_label: str) -> None:
        self.unranked.upsert(
            lookup(events, hasher.ranks, "user_id", "left_anti").distinct(), batch_label
        )
        incoming = materialize(
            hasher.signatures(events).withColumnRenamed("signature", "arrived")
        )
        existing = self.table.read(only=incoming)
        min_hashes = zip_with("arrived", "signature", lambda new, old: least(new, old))
        merged_cols = {
            "signature": coalesce(min_hashes, "arrived"),
            "touched": lit(True),
        }
        self.table.upsert(
            incoming.join(existing, "business_id", "left").withColumns(merged_cols),
            batch_label,
        )
