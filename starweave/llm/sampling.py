"""Bounded samples for fitting the classifiers, the only use of sampling in this package."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod

from starweave.llm.tasks import store


def bounded_sample(df: DataFrame, row_hash: Column, max_rows: int) -> DataFrame:
    """Return a materialised sample of at most ``max_rows`` distinct rows, chosen by ``row_hash``.

    The sample is independent of partitioning, and empty only if ``df`` is. A prefilter ensures
    that about ``2 * max_rows`` rows reach the sort in total, rather than that many per partition.
    """
    n_rows, min_hash = df.agg(count("*"), F.min(row_hash)).first()
    modulus = max(n_rows // (2 * max_rows), 1)
    candidates = df.filter(
        pmod(row_hash, lit(modulus)) == (min_hash or 0) % modulus
    ).distinct()
    return store(candidates.orderBy(row_hash, *df.columns).limit(max_rows))
