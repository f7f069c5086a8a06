"""Dictionary encoding of user and business ids as dense integer indexes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from starweave.functions.validity import has_ids, is_finite
from starweave.plans.joins import lookup
from starweave.plans.ordering import with_position
from starweave.schema import PAIR_KEYS, SIDES, Side


def build_id_dictionary(ratings: DataFrame, side: Side) -> DataFrame:
    """Map a side's ids to 0-based ranks in code point order, ignoring rows missing either id."""
    return with_position(
        ratings.filter(has_ids()).select(side.id).distinct(), [side.id], side.idx
    )


def encode_ratings(
    ratings: DataFrame, dictionaries: Mapping[Side, DataFrame]
) -> DataFrame:
    """Replace ids with indexes, drop rows missing either id, and set non-finite stars to null."""
    encoded = ratings
    for side in SIDES:
        encoded = lookup(
            encoded,
            dictionaries[side],
            side.id,
            "inner",
            ratings.groupBy(side.id).count(),
        )
    stars = when(is_finite("stars"), col("stars")).alias("stars")
    return encoded.select("line_no", *(side.idx for side in SIDES), stars)


def decode_ratings(
    encoded: DataFrame, dictionaries: Mapping[Side, DataFrame]
) -> DataFrame:
    """Restore the original user and business ids of encoded ratings."""
    for side in SIDES:
        encoded = lookup(encoded, dictionaries[side], side.idx)
    return encoded.select("line_no", *PAIR_KEYS, "stars")
