"""Shared plumbing: reading tables, Arrow-batched row functions, and cutting lineage."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerweave.session import checkpoint_dir

ARROW = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
         "boolean": pa.bool_(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64()),
         "array<double>": pa.list_(pa.float64()), "array<int>": pa.list_(pa.int32())}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors share."""
    return checkpoint_dir(spark)


def map_batches(df: DataFrame, fn: Callable[[dict[str, list]], dict[str, list]],
                schema: dict[str, str], rows: int = 1000) -> DataFrame:
    """Applies ``fn`` to slices of at most ``rows`` rows, columns as Python lists in and out.

    Slices keep the memory of a task bounded whatever the size of its partition. A column
    named ``row`` is handed on as it is, so whole rows can pass by without a join.
    """
    arrow = [pa.field(name, ARROW[kind]) for name, kind in schema.items()]
    carried = [f for f in df.schema.fields if f.name == "row"]

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                out = fn({n: part.column(i).to_pylist() for i, n in enumerate(part.schema.names) if n != "row"})
                kept = [part.column("row")] if carried else []
                yield pa.RecordBatch.from_arrays([*kept, *(pa.array(out[f.name], type=f.type) for f in arrow)],
                                                 names=["row"] * len(kept) + [f.name for f in arrow])

    made = T.StructType.fromDDL(", ".join(f"`{n}` {k}" for n, k in schema.items()))
    return df.mapInArrow(run, T.StructType([*carried, *made.fields]))


def texts(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: bool = False) -> DataFrame:
    """The id and the text, a null text as an empty one. Other columns do not matter; with
    ``carry`` they come along in a struct named ``row``."""
    return df.select(*([F.struct("*").alias("row")] if carry else []), F.col(id_col).cast("bigint").alias("doc_id"),
                     F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def settled(df: DataFrame) -> DataFrame:
    """The rows written once to the shared checkpoint folder, so that a lost executor
    costs no recomputation of what came before."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


BROADCAST_ROWS = 2_000_000  # of a few numbers each: the largest table sent to all executors


def lookup(df: DataFrame, size: int | None = None) -> DataFrame:
    """A settled table of narrow rows, marked for broadcast if its counted size allows. A larger
    one is left to a shuffled join. Where rows hold arrays, ``size`` is the number of all elements."""
    return F.broadcast(df) if (df.count() if size is None else size) <= BROADCAST_ROWS else df
