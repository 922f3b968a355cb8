"""Apply a Python function to text rows in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def annotate(
    df: DataFrame,
    inputs: Sequence[str],
    keep: Sequence[str],
    fields: str,
    make: Callable[[], Callable[..., tuple]],
) -> DataFrame:
    """Add columns that a Python function computes from each row.

    ``make()`` runs once per task and returns the row function; the row
    function takes the values of ``inputs`` and returns one value per column
    of ``fields`` (a DDL string).  The result has the ``keep`` columns, in
    place and untouched, then the new ones; a kept column that has the name of
    a new one gives way to it.
    """
    added = StructType.fromDDL(fields)
    names = {f.name.lower() for f in added}
    kept = [c for c in keep if c.lower() not in names]
    inner = [f"_in{i}" for i in range(len(inputs))]
    source = df.select(*[F.col(f"`{c}`") for c in kept], *[F.col(f"`{c}`").alias(n) for c, n in zip(inputs, inner)])
    schema = StructType([source.schema[i] for i in range(len(kept))] + list(added))
    kinds = list(to_arrow_schema(added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = make()
        for batch in batches:
            values = [batch.column(len(kept) + i).to_pylist() for i in range(len(inputs))]
            found = list(zip(*map(row, *values))) or [()] * len(kinds)
            columns = [batch.column(i) for i in range(len(kept))]
            columns += [pa.array(v, k.type) for v, k in zip(found, kinds)]
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in schema])

    return source.mapInArrow(run, schema)


def expand(
    df: DataFrame,
    inputs: Sequence[str],
    fields: str,
    make: Callable[[], Callable[..., Iterator[tuple]]],
) -> DataFrame:
    """Turn each row into any number of rows of ``fields``; ``make`` as in :func:`annotate`."""
    schema = StructType.fromDDL(fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = make()
        for batch in batches:
            found = [x for values in zip(*(c.to_pylist() for c in batch.columns)) for x in row(*values)]
            columns = list(zip(*found)) or [()] * len(arrow)
            yield pa.RecordBatch.from_arrays([pa.array(v, k.type) for v, k in zip(columns, arrow)], schema=arrow)

    return df.select(*[F.col(f"`{c}`") for c in inputs]).mapInArrow(run, schema)
