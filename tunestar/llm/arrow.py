"""Add computed columns to a DataFrame from a function over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Rows computed together; their texts are in memory as Python strings at that time.
ROWS = 1024


def map_columns(
    df: DataFrame, added: T.StructType, compute: Callable[[pa.RecordBatch], list[pa.Array]], keep: Sequence[str] | None = None
) -> DataFrame:
    """The ``keep`` columns of ``df`` (default: all) and those of ``added``, which ``compute`` returns per slice of a batch.

    ``compute`` sees every column of ``df``; kept columns with an added column's name are replaced.
    """
    kept = [f for f in df.schema.fields if f.name not in added.names and (keep is None or f.name in keep)]
    names = [f.name for f in kept]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                some = batch.slice(at, ROWS)
                yield pa.RecordBatch.from_arrays([*(some.column(n) for n in names), *compute(some)], names=[*names, *added.names])

    return df.mapInArrow(apply, T.StructType([*kept, *added.fields]))
