"""How the operators hand documents to their tasks, and where they keep costly results."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr
from pyspark.sql.pandas.types import to_arrow_schema

from millrace.llm.arrays import lengths_to_offsets, iter_runs
from millrace.runtime import make_unique_path
from millrace.schemas import as_struct

SLICE_BYTES = 2 << 20
_ROW_BYTES = 512


def select_texts(docs: DataFrame) -> DataFrame:
    """Only doc_id and text, so that no other column's name can clash. A null text becomes empty."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")


def in_fold(folds: int, fold: int) -> Column:
    """Whether a row's doc_id falls into one of several stable, even folds. A null falls into none."""
    return expr(f"crc32(binary(string(doc_id))) % {folds} <=> {fold}")


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about SLICE_BYTES of one column, which bounds a task's memory. No value is cut."""
    for batch in batches:
        lengths = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        )
        for _, rows in iter_runs(
            lengths_to_offsets(lengths + _ROW_BYTES)[:-1] // SLICE_BYTES
        ):
            yield batch[rows]


def map_texts(
    analyse: Callable[[pa.Array], Mapping[str, object]], schema: str
) -> Column:
    """A struct column from column text. `analyse` gets some whole texts and returns each field for all of them."""
    fields = to_arrow_schema(as_struct(schema))

    def analysed(texts: pa.Array) -> pa.Array:
        slices = slice_batches([pa.record_batch({"text": texts})])
        results = [
            pa.record_batch(analyse(part["text"]), schema=fields) for part in slices
        ]
        return pa.Table.from_batches(results, fields).to_struct_array().combine_chunks()

    return arrow_udf(analysed, as_struct(schema))(col("text").cast("string"))


def materialize_parquet(rows: DataFrame, label: str) -> DataFrame:
    """Rows computed once into a Parquet table in the shared folder, whose narrow columns can then be read alone."""
    path = make_unique_path(rows.sparkSession, label)
    write_compact(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_compact(rows: DataFrame, path: str) -> None:
    """Write a new Parquet table of long binary values, in row groups small enough for a modest heap."""
    options = {
        "parquet.block.size": 16 << 20,
        "parquet.compression.codec.zstd.level": 1,
    }
    rows.write.options(**options).parquet(path, compression="zstd")
