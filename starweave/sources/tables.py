"""Tables maintained by the batch jobs. Consumers get the current rows with ``read()``."""

from pyspark.sql import SparkSession

from starweave.schema import BUSINESS_PAIR_KEYS, PAIR_KEYS, Side
from starweave.sources.store import StoredTable

_PAIR_COLUMNS = "user_id string, business_id string"
_BUSINESS_PAIR_COLUMNS = "business_id1 string, business_id2 string"


def current_ratings_table(spark: SparkSession, store_dir: str) -> StoredTable:
    """Return the table holding the latest rating for each user-business pair."""
    schema_ddl = f"{_PAIR_COLUMNS}, stars double"
    return StoredTable(spark, f"{store_dir}/current_ratings", schema_ddl, PAIR_KEYS)


def profile_table(spark: SparkSession, store_dir: str, side: Side) -> StoredTable:
    """Return the table holding the latest profile of each user or business."""
    return StoredTable(
        spark, f"{store_dir}/{side.kind}_profiles", side.profile_fields, [side.id]
    )


def similar_pairs_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of all business pairs with similar rater sets."""
    return StoredTable(
        spark, path, f"{_BUSINESS_PAIR_COLUMNS}, similarity double", BUSINESS_PAIR_KEYS
    )


def weights_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of all positive correlations between businesses."""
    schema_ddl = f"{_BUSINESS_PAIR_COLUMNS}, n_common bigint, weight double"
    return StoredTable(spark, path, schema_ddl, BUSINESS_PAIR_KEYS)


def predictions_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of neighborhood-based predictions for the requested pairs."""
    return StoredTable(
        spark, path, f"{_PAIR_COLUMNS}, prediction double, source string", PAIR_KEYS
    )
