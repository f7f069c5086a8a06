"""Detect bots: users with too many ratings to enumerate the pairs that only they co-rate."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, coalesce, col, desc, lit, when

from starweave.operators import histories
from starweave.operators.matrix import RatingMatrix
from starweave.operators.sets import PackedSets, member_idx
from starweave.plans.joins import lookup
from starweave.plans.scratch import materialize

# Only the heaviest users are treated as bots, which caps the business classes at 2 ** MAX_BOTS.
# Pairs from the remaining heavy users are enumerated, so this limit never affects results.
MAX_BOTS = 10


@dataclass(frozen=True)
class Bots:
    """The bots' user indexes, and the materialized class of each rater set that contains a bot.

    A set's class is the ``bots`` column, a bitmask of the bots among its members. A single heavy
    user needs no special handling, so there are either no bots or at least two.
    """

    idxs: tuple[int, ...] = ()
    classes: DataFrame | None = None

    @classmethod
    def of(cls, matrix: RatingMatrix, rater_sets: PackedSets) -> "Bots":
        """Identify the bots and compute the bitmask of each rater set that contains one."""
        heavy_users = matrix.users.filter(col("n_ratings") > histories.MAX_BASKET_SIZE)
        ranked_users = heavy_users.orderBy(desc("n_ratings"), "user_id").select("idx")
        if len(bot_rows := ranked_users.take(MAX_BOTS)) < 2:
            return cls()
        idxs = tuple(bot.idx for bot in bot_rows)
        bot_bits = (
            rater_sets.memberships()
            .withColumn("bit", cls(idxs).bit())
            .filter("bit > 0")
        )
        return cls(
            idxs, materialize(bot_bits.groupBy("idx").agg(bit_or("bit").alias("bots")))
        )

    def bit(self) -> Column:
        """Return the bit flag for a set's ``member``, or 0 if it is not a bot."""
        bits = (when(member_idx() == bot, 1 << i) for i, bot in enumerate(self.idxs))
        return coalesce(*bits, lit(0))

    def with_class(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Add the ``bots`` bitmask by joining on ``idx``; both column names take ``suffix``."""
        if self.classes is None:
            return df.withColumn(f"bots{suffix}", lit(0))
        classes = self.classes.toDF(f"idx{suffix}", f"bots{suffix}")
        return lookup(df, classes, f"idx{suffix}").fillna(0, [f"bots{suffix}"])
