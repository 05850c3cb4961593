"""Rank all documents for each of a set of questions by the words they share.

There is no index of the documents. The terms of all questions form one
Aho-Corasick automaton, each guarded by a space on both sides, and every text
is run through it as it is read: the matches are the term frequencies, and they
lead to the questions that ask for the term. A first pass counts documents and
their terms; a second one scores and keeps each task's best documents per
question, so no list of all (question, document) pairs ever exists.

Questions come in blocks of bounded size; each block takes its own passes over
the documents. Scores are integers, so the ranking is the same on every run.

Terms are runs of digits, ASCII letters and all other non-ASCII characters,
with A-Z in lower case. Null texts have none. Each row of the documents is
ranked, repeated ones too; those without an id come last among equals.
Questions that share an id are one question with all their terms; other
columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from floodsense.llm.common import read

BEST = 50
#: Terms of the questions that one pass over the documents looks for, repeats between questions included.
BLOCK_TERMS = 50_000
#: Documents scored at a time, and candidates held before all but the best are dropped.
ROWS, HELD = 128, 400_000
NO_ID = np.iinfo(np.int64).max
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Bytes that part terms become spaces, A-Z become a-z.
CLEAN = bytes(byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in bytes(range(256)).lower())


def query_terms(queries: DataFrame) -> DataFrame:
    """(item_id, terms) of ``queries`` (item_id, text): each question's terms, once each."""
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    term = F.explode(F.regexp_extract_all(lowered, F.lit(TERM), F.lit(0))).alias("term")
    return queries.select("item_id", term).groupBy("item_id").agg(F.sort_array(F.collect_set("term")).alias("terms"))


class TermScan:
    """Counts given terms in texts with one automaton."""

    def __init__(self, terms: list[str]):
        self.automaton = ahocorasick.Automaton()
        for number, term in enumerate(terms):
            self.automaton.add_word(f" {term} ", number)
        self.automaton.make_automaton()

    def count(self, text: str | None) -> tuple[int, Counter]:
        """The number of all terms in ``text``, and how often each given term occurs."""
        clean = (text or "").encode().translate(CLEAN)
        letters = np.frombuffer(b" " + clean, np.uint8) != 0x20
        n_terms = int(np.count_nonzero(letters[1:] > letters[:-1]))
        return n_terms, Counter(map(itemgetter(1), self.automaton.iter(f" {clean.decode()} ")))


def corpus_counts(docs: DataFrame, terms: list[str]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the documents that hold each of ``terms``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = TermScan(terms)
        totals = np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            for text in batch.column(0):
                n_terms, found = scan.count(text.as_py())
                totals[list(found)] += 1
                totals[-2:] += (n_terms > 0, n_terms)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals))), pa.array(totals)], ["number", "total"])

    counted = docs.select("text").mapInArrow(run, "number long, total long")
    totals = np.zeros(len(terms) + 2, np.int64)
    for number, total in counted.groupBy("number").agg(F.sum("total")).collect():
        totals[number] = total
    return int(totals[-2]), int(totals[-1]), totals[:-2]


class BestRows:
    """The highest-scoring documents of each question seen so far."""

    def __init__(self, n_items: int, best: int):
        self.best = best
        self.least = np.ones(n_items, np.int64)
        self.held = np.zeros((3, 0), np.int64)
        self.new: list[np.ndarray] = []

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """``scores`` has a row per document and a column per question."""
        row, item = np.nonzero(scores >= self.least)
        self.new.append(np.stack([item, ids[row], scores[row, item]]))
        if sum(part.shape[1] for part in self.new) > HELD:
            self.prune()

    def prune(self) -> np.ndarray:
        """Keeps the best of each question: its number, document and score."""
        rows = np.concatenate([self.held, *self.new], axis=1)
        rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
        item = rows[0]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        last = place == self.best - 1
        self.least[item[last]] = rows[2, last]
        self.held, self.new = rows[:, place < self.best], []
        return self.held


def _best_in_tasks(docs: DataFrame, items: list[list[str]], best: int) -> DataFrame:
    """(number, doc_id, score, task): each task's ``best`` documents for each of ``items``, lists of terms."""
    terms = sorted(set().union(*items))
    n_docs, n_all, holding = corpus_counts(docs, terms)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
    place = {term: i for i, term in enumerate(terms)}
    wanted = np.array([place[term] for item in items for term in item])
    starts = np.cumsum([0, *map(len, items[:-1])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan, found = TermScan(terms), BestRows(len(items), best)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part = batch.slice(first, ROWS)
                scores = np.zeros((part.num_rows, len(terms)), np.int64)
                for i, text in enumerate(part.column(1)):
                    n_terms, counts = scan.count(text.as_py())
                    if counts:
                        length = 20 * (50 + 50 * n_terms * n_docs // n_all)
                        at, tf = list(counts), np.fromiter(counts.values(), np.int64, len(counts))
                        scores[i, at] = weights[at] * (1_000_000_000 * tf // (1000 * tf + length))
                ids = part.column(0).fill_null(NO_ID).to_numpy()
                found.add(ids, np.add.reduceat(scores[:, wanted], starts, axis=1))
        number, ids, score = found.prune()
        task = np.full(len(number), TaskContext.get().partitionId())
        columns = [pa.array(number), pa.array(ids, mask=ids == NO_ID), pa.array(score), pa.array(task)]
        yield pa.RecordBatch.from_arrays(columns, ["number", "doc_id", "score", "task"])

    source = docs.select(F.col("doc_id").cast("long"), "text")
    return source.mapInArrow(run, "number long, doc_id long, score long, task long")


def _ranked(found: DataFrame, best: int, *by: str | Column) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def _blocks(items: Iterable[Row]) -> Iterator[list[Row]]:
    """``items`` in order, in lists of at most BLOCK_TERMS terms or of one item."""
    block, size = [], 0
    for item in items:
        if block and size + len(item.terms) > BLOCK_TERMS:
            yield block
            block, size = [], 0
        block.append(item)
        size += len(item.terms)
    if block:
        yield block


def search(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``best`` of ``docs`` (doc_id, text) for each of ``queries`` (item_id, text).

    Documents that share no term with a question are left out.
    """
    spark = docs.sparkSession
    item_id = StructField("item_id", queries.schema["item_id"].dataType)
    result = StructType([item_id, *StructType.fromDDL("rank int, doc_id long, score long")])
    ranked = [spark.createDataFrame([], result)]
    for block in _blocks(query_terms(queries).orderBy("item_id").toLocalIterator()):
        found = _best_in_tasks(docs, [item.terms for item in block], best)
        # first the best of every few tasks, so that no question's candidates from all tasks meet unthinned
        found = _ranked(_ranked(found, best, "number", F.col("task") % 64), best, "number")
        numbered = StructType([StructField("number", LongType()), item_id])
        names = spark.createDataFrame([(i, item.item_id) for i, item in enumerate(block)], numbered)
        ranked.append(found.join(F.broadcast(names), "number").select(*result.names))
    return reduce(DataFrame.unionByName, ranked)


def search_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 best documents for each question of the benchmark."""
    docs = read(spark, tables_dir, "documents", "doc_id", "text")
    return search(docs, read(spark, tables_dir, "benchmark", "item_id", "text"))
