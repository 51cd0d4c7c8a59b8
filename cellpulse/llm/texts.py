"""Helpers shared by the text operators: table access and Arrow batch loops."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows handed to a function at once; texts vary from a few bytes to megabytes.
ROWS_AT_ONCE = 512
#: Entries that a ``Memory`` holds and length of the longest key; what is known of so short a key is short too,
#: so this bounds its bytes: typically 90 MB.
ENTRIES, LONG = 400_000, 64


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` as long and the whole text, null texts as empty; other columns go."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def map_columns(frame: DataFrame, schema: str,
                rows: Callable[..., Iterable[tuple]]) -> DataFrame:
    """Apply ``rows(*columns)`` to a few hundred rows at a time.

    ``rows`` gets one Python list per input column and yields output tuples.
    Memory per task follows the size of these rows, not of the partition.
    """
    arrow_schema = arrow_of(frame.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                out = list(rows(*(c.to_pylist() for c in part.columns)))
                if out:
                    yield to_batch(out, arrow_schema)

    return frame.mapInArrow(run, schema)


class Memory(dict):
    """What was worked out for short keys such as words, up to ``ENTRIES`` of them.

    Python workers outlive their tasks and go on to other operators, so only the
    memory last added to keeps its entries.
    """

    latest: Memory | None = None

    def keep(self, key: str | bytes, value: Any) -> None:
        if len(key) <= LONG:
            if Memory.latest is not self or len(self) >= ENTRIES:
                self.start_anew()
            self[key] = value

    def start_anew(self) -> None:
        if Memory.latest is not None:
            Memory.latest.clear()
        Memory.latest = self

    def recall(self, keys: set, learn: Callable[[list], Iterable]) -> dict:
        """Values of all ``keys``; ``learn`` gives those of the new ones, in order."""
        known = {key: self[key] for key in keys & self.keys()}
        new = list(keys - known.keys())
        fresh = dict(zip(new, learn(new)))
        for key, value in fresh.items():
            self.keep(key, value)
        return known | fresh


def to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(values, type=field.type) for values, field in zip(zip(*rows), schema)],
        schema=schema)


def arrow_of(spark: SparkSession, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    return to_arrow_schema(StructType.fromDDL(schema))


def tokenizer_path(name: str, folder: str | None) -> str:
    """A vocabulary file; without a folder, the one named by TOKENIZER_DIR where the task runs."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
