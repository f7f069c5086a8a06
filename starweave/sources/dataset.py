"""Locate and load the inputs in a dataset directory by naming convention."""

import fnmatch
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starweave import filesystem
from starweave.plans.concurrency import map_concurrently
from starweave.schema import SIDES, Side
from starweave.sources import readers

SUFFIXES = (".parquet", ".csv", ".json", "")

# Fallback glob patterns for the file names commonly used in raw exports.
EXPORT_NAMES = {
    "train_ratings": "*train.csv",
    "val_ratings": "*val.csv",
    "user_profiles": "user.json",
    "business_profiles": "business.json",
}


class Dataset:
    """Resolves each input to ``NAME.parquet``, ``NAME.csv``, ``NAME.json`` or a directory ``NAME``.

    If none exists, falls back to the input's glob pattern in ``EXPORT_NAMES``, which must match
    exactly one file.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = str(data_dir).rstrip("/")

    def find(self, name: str) -> str | None:
        """Return the path of an input, or None if it cannot be resolved."""
        for suffix in SUFFIXES:
            if filesystem.exists(self.spark, path := f"{self.folder}/{name}{suffix}"):
                return path
        file_names = filesystem.list_names(self.spark, self.folder)
        matches = fnmatch.filter(file_names, EXPORT_NAMES.get(name, name))
        return f"{self.folder}/{matches[0]}" if len(matches) == 1 else None

    def path(self, name: str) -> str:
        """Return the path of a required input, or raise ``FileNotFoundError``."""
        path = self.find(name)
        if path is None:
            raise FileNotFoundError(f"No input named {name} in {self.folder}")
        return path

    @cached_property
    def train(self) -> DataFrame:
        """The training ratings."""
        return readers.read_ratings(self.spark, self.path("train_ratings"))

    @cached_property
    def validation(self) -> DataFrame:
        """Held-out ratings for tuning and evaluation."""
        return readers.read_ratings(self.spark, self.path("val_ratings"))

    @cached_property
    def requests(self) -> DataFrame:
        """The user-business pairs to score."""
        return readers.read_requests(self.spark, self.path("test_pairs"))

    @cached_property
    def feed(self) -> DataFrame:
        """Rating events that arrived after the training ratings."""
        return readers.read_feed(self.spark, self.path("rating_feed"))

    @cached_property
    def profiles(self) -> dict[Side, DataFrame]:
        """User and business profile records, keyed by side."""

        def load_profiles(side: Side) -> DataFrame:
            return readers.read_profiles(
                self.spark, self.path(f"{side.kind}_profiles"), side
            )

        return dict(zip(SIDES, map_concurrently(self.spark, load_profiles, SIDES)))
