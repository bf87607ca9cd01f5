"""Computing columns from Arrow arrays while the other columns pass through."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut batches into short ones, so that what a task derives from them stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def append_columns(df: DataFrame, added: str,
                   compute: Callable[[pa.RecordBatch], list]) -> DataFrame:
    """``df`` with the columns of the DDL text ``added``.

    ``compute`` gets a slice of rows and returns one list or array for each
    added column. A column of ``df`` with the name of an added one is replaced.
    """
    new = StructType.fromDDL(added)
    taken = {name.lower() for name in new.names}
    kept = [f for f in df.schema.fields if f.name.lower() not in taken]
    schema = StructType(kept + new.fields)
    kept_names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in new.fields]
        for part in slices(batches):
            columns = [part.column(name) for name in kept_names]
            columns += [pa.array(values, kind) if isinstance(values, list) else values.cast(kind)
                        for values, kind in zip(compute(part), types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return df.mapInArrow(run, schema)
