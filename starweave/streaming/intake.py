"""Exactly-once ingestion of incoming files into the rating, request and profile tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from starweave.operators.profiles import Profiles, current_profiles
from starweave.plans.concurrency import run_concurrently
from starweave.plans.scratch import materialize
from starweave.schema import LINES_SCHEMA, SIDES, Side
from starweave.sources import parsers
from starweave.sources.dataset import Dataset
from starweave.sources.lines import number_lines, with_input_split
from starweave.sources.readers import TEXT_LINES_SCHEMA, is_parquet_table, stream_table
from starweave.sources.store import StoredTable
from starweave.sources.tables import profile_table
from starweave.streaming.batches import BatchHandler, process_batches, write_batches
from starweave.streaming.rating_log import RatingLog


class DeliveryStore:
    """Input tables of the hybrid model, loaded incrementally from incoming files.

    Each source is a file stream whose checkpoint tracks the files already ingested. Ratings and
    requests are appended, profiles are upserted, and invalid lines are quarantined per source.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark = spark
        self.folder = store_dir
        self.ratings = RatingLog(spark, f"{store_dir}/ratings")
        self.requests = StoredTable(
            spark, f"{store_dir}/requests", "user_id string, business_id string"
        )
        self.profile_tables = {
            side: profile_table(spark, store_dir, side) for side in SIDES
        }

    def quarantine(self, source: str) -> StoredTable:
        """Return the quarantine table for a source, such as ``rating_lines``."""
        return StoredTable(
            self.spark, f"{self.folder}/quarantine/{source}", parsers.QUARANTINE_SCHEMA
        )

    def profiles(self) -> Profiles:
        """Return the stored profiles as profile records, one per id."""
        return {
            side: table.read().withColumn("line_no", lit(0))
            for side, table in self.profile_tables.items()
        }

    def prepare(self, ratings_df: DataFrame, profiles: Profiles) -> None:
        """Initialize the rating and profile tables, skipping any that already exist."""
        run_concurrently(
            self.spark,
            partial(self.ratings.start, ratings_df),
            *(
                partial(table.create, current_profiles(profiles[side], side))
                for side, table in self.profile_tables.items()
            ),
        )

    def follow(
        self, dataset: Dataset, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start an ingestion stream for each of the four ``*_lines`` sources that is present."""
        handlers = {
            "rating_lines": (parsers.parse_rating_lines, self._append_ratings),
            "pair_lines": (parsers.parse_request_lines, self.requests.append),
        }
        for side in SIDES:
            handlers[f"{side.kind}_lines"] = (
                partial(parsers.parse_profile_lines, side=side),
                partial(self._upsert_profiles, side),
            )
        return [
            self._follow(source, path, parse_lines, write_records, trigger_interval)
            for source, (parse_lines, write_records) in handlers.items()
            if (path := dataset.find(source))
        ]

    def _follow(
        self,
        source: str,
        path: str,
        parse_lines: Callable[[DataFrame], DataFrame],
        write_records: BatchHandler,
        trigger_interval: str | None,
    ) -> StreamingQuery:
        def ingest_batch(lines: DataFrame, batch_label: str) -> None:
            parsed_df = materialize(parse_lines(lines), self.spark)
            self.quarantine(source).append(parsers.rejected(parsed_df), batch_label)
            write_records(parsers.get_valid_records(parsed_df), batch_label)

        def ingest_text_batch(text_df: DataFrame, batch_label: str) -> None:
            ingest_batch(number_lines(text_df), batch_label)

        checkpoint_dir = f"{self.folder}/checkpoints/{source}"
        if is_parquet_table(path):
            lines_stream = stream_table(self.spark, path, LINES_SCHEMA)
            return process_batches(
                lines_stream, ingest_batch, checkpoint_dir, trigger_interval
            )
        text_stream = with_input_split(
            self.spark.readStream.schema(TEXT_LINES_SCHEMA).text(path)
        )
        return write_batches(
            text_stream, ingest_text_batch, checkpoint_dir, trigger_interval
        )

    def _append_ratings(self, batch_df: DataFrame, batch_label: str) -> None:
        self.ratings.extend(batch_df, ["line_no"], batch_label)

    def _upsert_profiles(
        self, side: Side, batch_df: DataFrame, batch_label: str
    ) -> None:
        self.profile_tables[side].upsert(current_profiles(batch_df, side), batch_label)
