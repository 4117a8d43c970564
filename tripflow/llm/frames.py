"""Small helpers shared by the text operators: row keys, added columns, task batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ..sources.feeds import table_path


# Rows worked on and sent back at a time, so that results add little to a batch's memory.
ROWS_AT_ONCE = 1000


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` without columns of these names (in any letter case), which an operator is about to add."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def add_columns(
    df: DataFrame, fields: list[StructField], compute: Callable[[pa.RecordBatch], list[pa.Array]], used_up: str | None = None
) -> DataFrame:
    """``df`` with the Arrow arrays that ``compute`` makes of each batch appended as ``fields``.

    Column ``used_up`` is there for ``compute`` only and isn't sent back.
    """
    names = [f.name for f in fields]
    df = without(df, names)
    kept = [i for i, c in enumerate(df.columns) if c != used_up]
    schema = StructType([*(df.schema.fields[i] for i in kept), *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                own = batch.select(kept)
                yield pa.RecordBatch.from_arrays([*own.columns, *compute(batch)], [*own.schema.names, *names])

    return df.mapInArrow(run, schema)


def chunks_for(df: DataFrame, text: str, chars: int) -> int:
    """How many parts of about ``chars`` characters the texts make (at least 1)."""
    total = df.agg(F.sum(F.length(text).cast("long"))).first()[0] or 0
    return int(total // chars) + 1


def whole_groups(batches: Iterator[pa.RecordBatch], by: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted batches cut anew so that none parts a group, with each group's first row (and the end).

    The rows must be sorted by the integer columns ``by``.
    """
    rest: pa.Table | None = None

    def firsts(table: pa.Table) -> np.ndarray:
        new = np.ones(table.num_rows + 1, bool)
        new[1:-1] = False
        for c in by:
            values = np.asarray(table.column(c))
            new[1:-1] |= values[1:] != values[:-1]
        return np.flatnonzero(new)

    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
        cuts = firsts(table)
        rest = table.slice(cuts[-2])
        if len(cuts) > 2:
            yield table.slice(0, cuts[-2]), cuts[:-1]
    if rest is not None:
        yield rest, firsts(rest)
