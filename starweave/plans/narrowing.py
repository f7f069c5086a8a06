"""Downcast numeric arrays to reduce shuffle size, in rows where the cast is lossless."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

_PREFIX = "_narrow_"


def downcast_arrays(df: DataFrame, **element_types: str) -> DataFrame:
    """Move each named array to a column of the given element type where the cast is lossless."""
    columns = {}
    for name, element_type in element_types.items():
        downcast = col(name).try_cast(f"array<{element_type}>")
        is_lossless = downcast.cast(df.schema[name].dataType.simpleString()).eqNullSafe(
            col(name)
        )
        columns |= {
            _PREFIX + name: when(is_lossless, downcast),
            name: when(~is_lossless, col(name)),
        }
    return df.withColumns(columns)


def restore_array_types(df: DataFrame) -> DataFrame:
    """Undo ``downcast_arrays``, restoring the original columns and types."""
    downcast_names = {
        name.removeprefix(_PREFIX): name
        for name in df.columns
        if name.startswith(_PREFIX)
    }
    restored = {
        name: coalesce(name, downcast_name)
        for name, downcast_name in downcast_names.items()
    }
    return df.withColumns(restored).drop(*downcast_names.values())
