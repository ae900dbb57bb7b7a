"""Running a function over whole texts, batch by batch, inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopstar.llm.words import text_slices
from shopstar.sources.warehouse import run_folder


def map_texts(
    docs: DataFrame,
    work: Callable[[pa.Array], Sequence],
    result: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: its id and what ``work`` returns for its text.

    ``work`` gets a run of texts of a few megabytes (a longer text comes
    alone; null comes as empty) and returns one sequence per column of
    ``result``, a DDL schema. Other columns of ``docs`` are not read.
    """
    schema = StructType([docs.schema[id_column], *StructType.fromDDL(result)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                values = [pa.array(v, arrow.field(k).type) for k, v in enumerate(work(texts), 1)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)).cast(arrow.field(0).type), *values], schema=arrow)

    return docs.select(docs[id_column], docs[text_column]).mapInArrow(run, schema)


def filter_texts(docs: DataFrame, keep: Callable[[pa.Array], np.ndarray], text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text ``keep`` marks true."""
    at_column = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(at_column)):
                yield batch.slice(at, len(texts)).filter(pa.array(np.asarray(keep(texts), bool)))

    return docs.mapInArrow(run, docs.schema)


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder that the cluster shares, and read from
    there: later steps neither recompute it nor depend on any one executor."""
    folder = run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
