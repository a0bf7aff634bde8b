"""Results read more than once, the id that stands for null, and free column names."""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame

from starmart.sources.storage import new_scratch_path

#: Stands for a null id, below all others.
NO_ID = -(2**63)


#: Parquet looks at the size of what it holds after 100 rows only, and reads a whole row group at once. For
#: rows of megabytes these options make it look after each one and keep row groups small.
LARGE_ROWS = MappingProxyType({"parquet.block.size": str(8 << 20), "parquet.page.size.row.check.min": "1", "parquet.page.size.row.check.max": "1"})


def stored(df: DataFrame, label: str, options: Mapping[str, str] = MappingProxyType({})) -> DataFrame:
    """Writes a table to the shared folder, with the given writer options, and reads it back, so that it is
    computed once and survives lost executors."""
    path = new_scratch_path(df.sparkSession, label)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.parquet(path)


def unused(name: str, df: DataFrame) -> str:
    """``name``, with as many underscores as it takes to differ from the columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name
