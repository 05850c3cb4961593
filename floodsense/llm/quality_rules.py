"""Keep the documents that read like trusted text, after a few firm rules.

Words are hashed to buckets. Two multinomials over
the buckets, one counted on trusted documents and one on the whole corpus, give
each bucket a log-likelihood ratio. It is smoothed towards the corpus's own word
shares, so words without evidence have ratio 0, however large either set is. A document's score is the mean ratio of its
words, so its length does not matter; below a fixed threshold it is
rejected, as are texts of very few words and texts that mostly repeat
themselves.

Everything is built-in Spark expressions over whole texts. Null texts count as
empty. Every row gives one row, repeated and null ids included. Without trusted
documents every ratio is 0 and only the rules decide.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodsense.llm.common import WORD_PATTERN, read

BUCKETS = 1 << 16
WINDOW = 5
#: Trusted words added to every bucket, both to those found and to those that the corpus's share lets expect.
SMOOTHING = 20.0
#: Mean log-likelihood ratio below which a document is rejected.
LEAST_RATIO = -0.4
#: Rows and bits a row of the marks of trusted ids: 8 MB of bits, however many ids there are. From some ten million
#: ids on they tell ever less apart, and more documents travel to the ids, at two bytes a word.
MARK_ROWS, MARK_BITS = 2048, 32768


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _with_words(docs: DataFrame) -> DataFrame:
    """Adds the text without nulls and its words."""
    text = F.coalesce("text", F.lit(""))
    spaced = text
    for blank in "\t\n\v\f\r":
        spaced = F.replace(spaced, F.lit(blank), F.lit(" "))
    return docs.withColumns({"_text": text, "_words": F.array_remove(F.split(spaced, " "), "")})


def _bucket(word: Column) -> Column:
    return F.hash(word).bitwiseAND(BUCKETS - 1)


def _mark_place(doc_id: Column) -> tuple[Column, Column]:
    """The row of the marks and the bit in it that stand for an id."""
    code = F.xxhash64(doc_id)
    return code.bitwiseAND(MARK_ROWS - 1), F.shiftright(code, 32).bitwiseAND(MARK_BITS - 1)


def perhaps_trusted(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without most of those whose doc_id is not in ``ids`` (_id); none that is there is lost.

    Each id sets one bit of a table of fixed size that every task gets, so documents stay where they are.
    """
    # ids hash alike only as values of one type
    row, bit = _mark_place(F.col("_id").try_cast(docs.schema["doc_id"].dataType))
    marks = ids.select(row.alias("_row"), bit.alias("_bit")).groupBy("_row").agg(F.bitmap_construct_agg("_bit").alias("_marks"))
    row, bit = _mark_place(F.col("doc_id"))
    byte = F.substring("_marks", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), bit.bitwiseAND(7).cast("int")) == 1
    return docs.join(F.broadcast(marks), (row == F.col("_row")) & is_set).select(*docs.columns)


def _bucket_lists(docs: DataFrame) -> DataFrame:
    """(doc_id, buckets): the bucket of each word in two bytes."""
    short = F.transform("_words", lambda word: (_bucket(word) - BUCKETS // 2).cast("short"))
    return _with_words(docs).select("doc_id", short.alias("buckets"))


def _count_buckets(lists: DataFrame) -> dict[int, int]:
    # a plain explode would first look for empty lists, which splits every text a second time
    words = lists.select(F.explode_outer("buckets").alias("bucket")).where("bucket is not null")
    counts = words.groupBy("bucket").agg(F.count("*").alias("n"))
    return {r.bucket + BUCKETS // 2: r.n for r in counts.collect()}  # at most BUCKETS rows


def likelihood_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """The log-likelihood ratio of each of the BUCKETS buckets.

    The corpus is counted on all of ``docs``, where they lie; the target on all those whose ids are
    in ``trusted`` (doc_id). Only documents that may be trusted meet the ids, as lists of two-byte buckets.
    """
    docs = docs.select("doc_id", "text")
    ids = trusted.select(F.col("doc_id").alias("_id")).where("_id is not null").distinct()
    raw = _count_buckets(_bucket_lists(docs))
    target = _count_buckets(_bucket_lists(perhaps_trusted(docs, ids)).join(ids, F.col("doc_id") == F.col("_id")))
    share = sum(target.values()) / max(1, sum(raw.values()))
    pairs = ((raw.get(i, 0), target.get(i, 0)) for i in range(BUCKETS))
    return [log((n + SMOOTHING) / (share * all_ + SMOOTHING)) if share else 0.0 for all_, n in pairs]


def _repeated_words() -> Column:
    """Words that lie in a window of five words found twice or more."""
    starts = F.slice("_triples", F.lit(1), F.greatest(F.size("_words") - WINDOW + 1, F.lit(0)))
    # a triple and the one two words on hold all five words
    windows = F.transform(starts, lambda triple, i: F.xxhash64(triple, F.get("_triples", i + 2)))

    def covered(found: Column) -> Column:
        def again(sorted_: Column) -> Column:
            same = lambda s, k: F.coalesce(F.get(sorted_, k)["window"] == s["window"], F.lit(False))
            return F.filter(sorted_, lambda s, k: same(s, k - 1) | same(s, k + 1))

        def length(places: Column) -> Column:
            reach = lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - p, F.lit(WINDOW)))
            return F.aggregate(F.transform(places, reach), F.lit(0), lambda a, b: a + b)

        ordered = F.sort_array(F.transform(found, lambda w, i: F.struct(w.alias("window"), i.alias("place"))))
        return _let(F.sort_array(F.transform(_let(ordered, again), lambda s: s["place"])), length)

    return _let(windows, lambda found: F.when(F.size(F.array_distinct(found)) < F.size(found), covered(found)).otherwise(0))


def judge_documents(docs: DataFrame, ratios: list[float], least: float = LEAST_RATIO) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, ratio, kept)."""
    # one string keeps the plan small; Spark turns it into an array once, when it plans
    table = F.split(F.lit(",".join(f"{ratio:.4f}" for ratio in ratios)), ",").cast("array<float>")
    lines = F.filter(F.split("_text", "\n", -1), lambda line: line.rlike(WORD_PATTERN))
    total = F.aggregate("_words", F.lit(0.0), lambda sum_, word: sum_ + F.get(table, _bucket(word)))
    triples = F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)))
    measured = _with_words(docs.select("doc_id", "text")).withColumn("_triples", triples).select(
        "doc_id",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("_text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        _let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        _repeated_words().cast("long").alias("n_repeat_words"),
        F.when(F.size("_words") > 0, total / F.size("_words")).alias("ratio"),
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), "ratio", (~failed & (F.col("ratio") >= least)).alias("kept"),
    )


def rules_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document judged; documents labelled as good quality are the trusted ones."""
    docs = read(spark, tables_dir, "documents", "doc_id", "text")
    trusted = read(spark, tables_dir, "labels", "doc_id", "quality").where("quality = 1")
    return judge_documents(docs, likelihood_ratios(docs, trusted))
