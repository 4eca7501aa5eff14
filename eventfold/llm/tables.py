"""Helpers the text operators share: reading tables, storing stages, viewing text as bytes."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.session import job_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write a stage to the shared job folder and read it back.

    Later stages then neither repeat its work nor depend on the executors that
    did it, and Spark knows its size when it chooses joins.  Every call has a
    folder of its own.
    """
    path = job_dir(df.sparkSession, "text", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_up_to(df: DataFrame, rows: int) -> DataFrame:
    """Mark a stored table for broadcasting if it has at most ``rows`` rows; else Spark chooses the join."""
    return F.broadcast(df) if df.count() <= rows else df


def split_number(key: Column, parts: int) -> Column:
    """The part, 0 to ``parts - 1``, that a row's key belongs to by the CRC-32 of its text."""
    return F.crc32(key.cast("string").cast("binary")) % parts


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an Arrow text column in one array, and each row's bounds in it.

    Row ``i`` is ``data[bounds[i]:bounds[i + 1]]``; a null is an empty row.
    """
    plain = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = plain.buffers()
    bounds = np.frombuffer(offsets, np.int64)[plain.offset:plain.offset + len(plain) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(plain) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]
