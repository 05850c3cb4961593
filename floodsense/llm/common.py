"""Small helpers the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from floodsense.workspace import new_run_dir

#: What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of one table of a tables folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet").select(*columns)


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    The written table cuts the lineage: a lost executor costs a re-read, not
    a recomputation, and several readers share one computation.
    """
    path = f"{new_run_dir(df.sparkSession, label)}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def add_columns(
    docs: DataFrame,
    schema: str,
    compute: Callable[[list[str]], list[pa.Array]],
    keep: list[str] | None = None,
    most: int = 10_000,
) -> DataFrame:
    """``docs`` with the columns of ``schema``, computed from whole texts batch by batch.

    Null texts reach ``compute`` as empty, at most ``most`` at a time. Columns of the same names are
    replaced. Only the columns in ``keep`` (all by default) come back.
    """
    added = StructType.fromDDL(schema)
    docs = docs.drop(*added.names)
    keep = [c for c in docs.columns if keep is None or c in keep]
    source = docs.select(*keep, F.col("text").alias("_whole_text"))
    result = StructType(source.schema.fields[:-1] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, most):
                part = batch.slice(start, most)
                texts = [text or "" for text in part.column(len(keep)).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *compute(texts)], result.names)

    return source.mapInArrow(run, result)


def row_key() -> Column:
    """Tells rows of (doc_id, text) apart: rows that share an id share it only if they are equal."""
    return F.xxhash64("doc_id", F.coalesce("text", F.lit("")))


def drop_rows(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``unwanted`` names by doc_id and row (its ``row_key``)."""
    gone = unwanted.select(F.col("doc_id").alias("_id"), F.col("row").alias("_row")).distinct()
    same = (F.col("_key") == F.col("_row")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    return docs.withColumn("_key", row_key()).join(gone, same, "left_anti").select(*docs.columns)


class WordCodes(dict):
    """Remembers what ``compute`` gives for each word, up to a bounded number of words."""

    def __init__(self, compute: Callable[[str], object], most: int = 100_000):
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, word: str):
        if len(self) >= self.most:
            self.clear()
        code = self[word] = self.compute(word)
        return code


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas in the array's order."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
