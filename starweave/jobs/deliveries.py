"""Jobs that incrementally ingest raw deliveries into a store and run the hybrid model on it."""

from pyspark.sql import DataFrame, SparkSession

from starweave.operators.boosting import BoostingParams
from starweave.operators.hybrid import BLEND_SETTINGS, HybridModel
from starweave.operators.neighbors import NeighborSettings
from starweave.sources.dataset import Dataset
from starweave.sources.sinks import write_predictions
from starweave.streaming.batches import await_all
from starweave.streaming.intake import DeliveryStore


def start_store(spark: SparkSession, input_dir: str, store_dir: str) -> None:
    """Initialize the store with the training ratings and profiles if it doesn't exist."""
    dataset = Dataset(spark, input_dir)
    DeliveryStore(spark, store_dir).prepare(dataset.train, dataset.profiles)


def refresh_hybrid(
    spark: SparkSession,
    delivery_dir: str,
    store_dir: str,
    output_path: str,
    settings: NeighborSettings = BLEND_SETTINGS,
    params: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Ingest new files, retrain, and write predictions for all pairs requested so far as CSV.

    Safe to rerun after an interruption at any point: each line is ingested exactly once.
    """
    store = DeliveryStore(spark, store_dir)
    await_all(store.follow(Dataset(spark, delivery_dir)))
    model = HybridModel.fit(store.ratings.read(), store.profiles(), settings, params)
    predictions = model.predict_pairs(store.requests.read())
    write_predictions(predictions, output_path)
    return predictions
