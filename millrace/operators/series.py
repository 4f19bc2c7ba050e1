"""Apply Python functions to entire sorted groups."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import attrgetter, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from millrace.schemas import Schema, as_struct

SeriesFunction = Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]]

_RESULT_BATCH_ROWS = 10_000


def repartition_and_sort(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Partition by key and sort within partitions, adding `is_first` to flag the first row of each key."""
    is_first = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}) = 1 AS is_first"
    return df.selectExpr("*", is_first).sortWithinPartitions(*keys, *order_by)


def stream_series(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    function: SeriesFunction,
    schema: Schema,
) -> DataFrame:
    """Call `function` once per key with an iterator over its sorted batches, and return the rows it yields.

    Only one batch is in memory at a time. Unlike with `applyInArrow`, Spark does the sorting, small groups are sent to
    Python together, and results are cast to the schema, so pass-through timestamps work in any session time zone.
    """
    spark_schema = as_struct(schema).toNullable()
    arrow_schema = to_arrow_schema(spark_schema)

    def combine_batches(results: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, schema_batches in groupby(results, attrgetter("schema")):
            yield from pa.Table.from_batches(schema_batches).combine_chunks().select(
                arrow_schema.names
            ).cast(arrow_schema).to_batches()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for _, series_batches in groupby(
            _split_batches_by_series(batches), itemgetter(0)
        ):
            for result in function(batch for _, batch in series_batches):
                buffer.append(result)
                buffered_rows += len(result) + 1
                if buffered_rows >= _RESULT_BATCH_ROWS:
                    yield from combine_batches(buffer)
                    buffer, buffered_rows = [], 0
        yield from combine_batches(buffer)

    return repartition_and_sort(df, keys, order_by).mapInArrow(
        process_partition, spark_schema
    )


def map_series(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    function: Callable[[pa.Table], pa.Table],
    schema: Schema,
) -> DataFrame:
    """Like `stream_series`, but pass each series as a single Arrow table. Each series must fit in memory."""
    return stream_series(
        df,
        keys,
        order_by,
        lambda batches: function(pa.Table.from_batches(batches)).to_batches(),
        schema,
    )


def _split_batches_by_series(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches at series boundaries and yield (series number, batch) pairs."""
    series_no = 0
    for flagged_batch in batches:
        is_first = flagged_batch["is_first"].to_numpy(zero_copy_only=False)
        batch = flagged_batch.drop_columns("is_first")
        for start, end in pairwise(
            sorted({0, *np.flatnonzero(is_first).tolist(), len(batch)})
        ):
            series_no += bool(is_first[start])
            yield series_no, batch.slice(start, end - start)
