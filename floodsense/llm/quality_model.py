"""Tell clean text from junk without hand-made labels.

A few heuristics each object to one sign of junk or stay silent. They overlap
and err, so expectation-maximisation estimates from their agreement alone how
far each can be trusted, and turns every combination of objections into a
probability that the text is good. With those probabilities as soft labels a
linear scorer is trained on hashed byte trigrams and text measures; it also
judges texts on which the heuristics are silent or split.

All documents take part in the estimate. The scorer is fitted on a bounded
number of documents, chosen by a hash of their text. Null and empty texts get
the score of a text without content, which is rejected only if the scorer says
so; every row keeps its place.
"""

from __future__ import annotations

import zlib
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodsense.llm.common import add_columns, read
from floodsense.llm.linear import fit_logistic

BUCKETS = 1 << 12
SYMBOLS = np.frombuffer(b"#*$%&|<>{}=~^\\", np.uint8)
IS_MARK = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>{}=~^\\!?@+_", np.uint8))
#: Each heuristic objects when its measure is at least this large.
OBJECTIONS = {
    "symbols": 0.2,
    "doubled_marks": 0.15,
    "capitals": 0.5,
    "exclamations": 0.3,
    "bars": 0.15,
    "echoes": 0.15,
    "sameness": 0.75,
}


def measures(text: str, data: np.ndarray) -> tuple[float, ...]:
    """The text's measures in the order of OBJECTIONS, all between 0 and 1."""
    words = text.split()
    n = max(1, len(words))
    count = np.bincount(data, minlength=256)
    capitals, small = count[65:91].sum(), count[97:123].sum()
    echoes = sum(map(eq, words, words[1:]))
    sameness = 1 - len(set(words)) / n if words else 0.0
    return (
        min(1.0, count[SYMBOLS].sum() / n),
        min(1.0, np.count_nonzero((data[1:] == data[:-1]) & IS_MARK[data[1:]]) / n),
        capitals / max(1, capitals + small),
        min(1.0, count[33] / n),
        min(1.0, count[124] / n),
        echoes / n,
        sameness,
    )


def votes(values: tuple[float, ...]) -> int:
    """One bit for each heuristic that objects."""
    return sum(1 << i for i, (v, least) in enumerate(zip(values, OBJECTIONS.values(), strict=True)) if v >= least)


def estimate_votes(counts: dict[int, int], rounds: int = 100) -> np.ndarray:
    """For each combination of objections, the probability that such a text is good.

    Expectation-maximisation over how often each combination occurs. The prior
    counts say that heuristics rarely object to good text; they keep a corpus
    without junk in one piece.
    """
    codes = np.arange(1 << len(OBJECTIONS))
    objects = (codes[:, None] >> np.arange(len(OBJECTIONS)) & 1).astype(float)
    seen = np.array([counts.get(int(code), 0) for code in codes], float)
    good = np.where(codes > 0, 0.1, 0.9)
    for _ in range(rounds):
        margin = np.log(((seen * good).sum() + 9) / ((seen * (1 - good)).sum() + 1))
        for sign, mass, yes, no in ((1, seen * good, 1, 99), (-1, seen * (1 - good), 6, 14)):
            chance = (mass @ objects + yes) / (mass.sum() + yes + no)
            margin = margin + sign * (objects @ np.log(chance) + (1 - objects) @ np.log(1 - chance))
        good = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
    return good


def features(data: np.ndarray, values: tuple[float, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed buckets and weights: root frequencies of byte trigrams, and the measures."""
    codes = data.astype(np.uint32)
    mixed = (codes[:-2] * np.uint32(0x9E3779B1)) ^ (codes[1:-1] * np.uint32(0x85EBCA77)) ^ (codes[2:] * np.uint32(0xC2B2AE3D))
    count = np.bincount((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(20), minlength=BUCKETS)
    where = np.flatnonzero(count)
    weight = np.sqrt(count[where] / max(1, len(mixed)))
    own = [zlib.crc32(name.encode()) % BUCKETS for name in OBJECTIONS]
    return np.r_[where, own], np.r_[weight, values].astype(np.float32)


class QualityModel(NamedTuple):
    vote_quality: np.ndarray
    weights: np.ndarray
    offset: float


def fit_quality(docs: DataFrame, rows: int = 4000) -> QualityModel:
    """Estimate the heuristics on all of ``docs`` and fit the scorer on about ``rows`` of them."""

    def vote(texts: list[str]) -> list[pa.Array]:
        return [pa.array([votes(measures(t, np.frombuffer(t.encode(), np.uint8))) for t in texts], pa.int32())]

    counted = add_columns(docs.select("text"), "votes int", vote, keep=[]).groupBy("votes").count()
    counts = {r.votes: r["count"] for r in counted.collect()}  # at most 2 ** len(OBJECTIONS) rows
    vote_quality = estimate_votes(counts)

    def sample(texts: list[str]) -> list[pa.Array]:
        found = []
        for text in texts:
            data = np.frombuffer(text.encode(), np.uint8)
            values = measures(text, data)
            found.append((float(vote_quality[votes(values)]), *features(data, values)))
        shares, where, weight = zip(*found, strict=True) if found else ((), (), ())
        return [
            pa.array(shares, pa.float64()),
            pa.array(where, pa.list_(pa.int32())),
            pa.array(weight, pa.list_(pa.float32())),
        ]

    limit = round(2**31 * min(1.0, rows / max(1, sum(counts.values()))))
    chosen = docs.select("text").where(F.xxhash64(F.coalesce("text", F.lit(""))).bitwiseAND(2**31 - 1) < limit)
    # copies share their hash: each text is taken once, however many there are
    got = add_columns(chosen.distinct(), "good double, place array<int>, weight array<float>", sample, keep=[]).toArrow()
    if not got.num_rows:
        return QualityModel(vote_quality, np.zeros(BUCKETS), 2.0)
    place, weight = (got[name].combine_chunks() for name in ("place", "weight"))
    row = np.repeat(np.arange(got.num_rows), place.value_lengths().to_numpy())
    x = np.zeros((got.num_rows, BUCKETS), np.float32)
    np.add.at(x, (row, place.flatten().to_numpy()), weight.flatten().to_numpy())
    weights, offset = fit_logistic(x, got["good"].to_numpy(), penalty=1e-5, steps=300)
    return QualityModel(vote_quality, weights, offset)


def score_quality(docs: DataFrame, model: QualityModel, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``quality`` (0 to 1) and ``vote_quality``, the heuristics' joint opinion."""

    def compute(texts: list[str]) -> list[pa.Array]:
        quality, opinion = [], []
        for text in texts:
            data = np.frombuffer(text.encode(), np.uint8)
            values = measures(text, data)
            where, weight = features(data, values)
            margin = float(model.weights[where] @ weight) + model.offset
            quality.append(1 / (1 + np.exp(-np.clip(margin, -30, 30))))
            opinion.append(float(model.vote_quality[votes(values)]))
        return [pa.array(quality, pa.float64()), pa.array(opinion, pa.float64())]

    return add_columns(docs, "quality double, vote_quality double", compute, keep)


def keep_good(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that the scorer, fitted on ``docs``, finds good; all columns as they were."""
    scored = score_quality(docs.withColumnsRenamed({"quality": "_q", "vote_quality": "_v"}), fit_quality(docs))
    kept = scored.where(F.col("quality") >= least).drop("quality", "vote_quality")
    return kept.withColumnsRenamed({"_q": "quality", "_v": "vote_quality"}).select(*docs.columns)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the scorer's quality, the heuristics' opinion and the verdict."""
    docs = read(spark, tables_dir, "documents", "doc_id", "text")
    scored = score_quality(docs, fit_quality(docs), keep=["doc_id"])
    return scored.withColumn("kept", F.col("quality") >= 0.5)
