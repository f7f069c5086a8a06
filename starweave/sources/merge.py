"""Incremental merges into a stored table that write only the changed rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from starweave.plans.scratch import materialize
from starweave.plans.sieve import sparse_lookup
from starweave.sources.store import DELETED, StoredTable


def replace_rows(table: StoredTable, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Replace the table rows in ``old_df`` with ``new_df`` in one atomic write.

    Returns the change set: the keys, the ``old`` values as a struct, and the ``action``
    (``inserted``, ``updated`` or ``deleted``). Skips the write if nothing changed.
    """
    value_struct = struct(*(name for name in table.names if name not in table.keys))
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "deleted")
        .otherwise("updated")
    )
    changes_df = materialize(
        old_df.select(*table.keys, value_struct.alias("old"))
        .join(new_df.select(*table.keys, value_struct.alias("new")), table.keys, "full")
        .filter(~col("old").eqNullSafe(col("new")))
    )
    if not changes_df.isEmpty():
        table.upsert(
            changes_df.select(*table.keys, "new.*", col("new").isNull().alias(DELETED))
        )
    return changes_df.select(*table.keys, "old", action.alias("action"))


def merge_rows(table: StoredTable, updates_df: DataFrame) -> DataFrame:
    """Upsert one row per key, and return the full table with each row's merge action.

    ``action`` is ``inserted``, ``updated`` or ``unchanged``, and the struct ``old`` holds the
    values before the merge.
    """
    updates_df = materialize(updates_df.select(*table.names))
    changes_df = replace_rows(table, table.read(only=updates_df), updates_df)
    value_struct = struct(*(name for name in table.names if name not in table.keys))
    return (
        sparse_lookup(table.read(), changes_df, table.keys)
        .withColumn(
            "old", when(col("action").isNull(), value_struct).otherwise(col("old"))
        )
        .fillna("unchanged", ["action"])
    )
