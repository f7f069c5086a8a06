"""Helpers for building small document DataFrames. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starweave.sources.literals import create_small_df

SYLLABLES = "ka lo mi ne su ta ve ri po du an el ös çé ña".split()

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    """key row count leaf ids start score kept fingerprint anchor recipe chunk epoch
    n_tokens domain payload digest page draw toxic rank column a.b""".split()
)


def prose(seed: object, n_words: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(word + rng.choice(separators) for word in words).capitalize()


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return ``doc_id, text`` rows with nulls, blanks, long text, and duplicate texts and ids."""
    base_text = prose("story", 300)
    passage = prose("passage", 60)
    return [
        *((doc_id, prose(doc_id, 20 + 7 * doc_id)) for doc_id in range(20)),
        (20, None),
        (21, ""),
        (22, " \t\n "),
        (23, base_text),
        (24, base_text),
        (25, base_text.replace("k", "K")),
        (26, base_text.upper()),
        (27, f"{base_text} and one more word"),
        (28, f"{prose(28, 30)}{passage}{prose(-28, 30)}"),
        (29, f"{passage} 𝄞 中文 \x00 {passage}"),
        (30, prose("long", 40_000)),
        (31, "a" * 5000),
        (32, prose("twice", 50)),
        (32, prose("twice", 50)),
        (33, prose("one", 40)),
        (33, prose("other", 40)),
        (-7, "two words"),
        (2**62, base_text),
        (None, base_text),
        (None, prose("nameless", 40)),
        (None, None),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition ``doc_id, text`` DataFrame with extra conflicting columns."""
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id bigint, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.select(
        "*", *(lit(name).alias(name) for name in CLASHING_COLUMNS)
    ).coalesce(3)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
