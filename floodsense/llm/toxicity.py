"""Score text for insults with a string-kernel support vector machine.

Two words are alike when they share subsequences of three characters, in
order but not necessarily adjacent; each counts less the wider it is spread.
An insult with characters dropped in between ("i-d-i-o-t") therefore stays
close to the plain one. Comparing every word of a corpus with every training
word is out of reach, so the kernel is approximated from a few landmark words
(Nyström's method), in whose space a linear machine is trained.

Labels say that a text is toxic, not which word makes it so. Training starts
from the words that toxic sentences hold more often than others, then takes in
turn the most toxic word of each toxic sentence as the example, and refits. A
text's score is a calibrated function of its most toxic words.

Null and empty texts get the score of a text without any such word. Every row
gives one row. Without labels of both kinds, every score is the share of toxic
labels, or 0 if there are none.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodsense.llm.common import add_columns, read
from floodsense.llm.linear import fit_logistic, fit_svm

#: Subsequences take their characters from stretches of this many.
REACH = 5
DECAY = 0.7
BUCKETS = 1 << 17
#: Words longer than the last width are compared in overlapping parts of it.
WIDTHS = (8, 12, 20)
#: So many words without insults take part in training, at most, in each turn.
CLEAN_WORDS = 4000
SPACED_OUT = re.compile(r"(?<!\S)\S(?:[ ]\S(?!\S)){2,}")
START = "^"  # marks where a word begins, so that its first letters count as such
EDGE = ".,;:!?\"'()[]#*$%&|<>"
#: A text's score looks at its most toxic words, this many, and at how many
#: distinct words pass each of the levels.
TOP = 3
LEVELS = (0.6, 0.9, 1.2, 1.5)
EVIDENCE = TOP + len(LEVELS) + 1


def words_of(text: str) -> set[str]:
    """Distinct lower-case words without the marks around them; letters
    written with blanks in between also count as one word."""
    text = text.lower()
    words = {START + word.strip(EDGE) for word in text.split()}
    words.update(START + m[0].replace(" ", "") for m in SPACED_OUT.finditer(text))
    return words


def _codes(words: list[str], width: int) -> np.ndarray:
    """The words' character codes in rows of ``width``, 0 beyond a word's end."""
    return np.array(words, dtype=f"U{width}").view(np.uint32).reshape(len(words), width)


def _subsequences(codes: np.ndarray) -> Iterable[tuple[np.ndarray, np.ndarray]]:
    """(hashed subsequence, weight) at every start, spread by spread."""
    width = codes.shape[1]
    for second, third in combinations(range(1, REACH), 2):
        a, b, c = codes[:, : width - third], codes[:, second : width - third + second], codes[:, third:]
        mixed = ((a * np.uint32(0x9E3779B1)) ^ b) * np.uint32(0x85EBCA77) ^ c
        yield (mixed * np.uint32(0xC2B2AE3D)) >> np.uint32(15), np.float32(DECAY ** (third - 2)) * (c > 0)


def _project(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    total = np.zeros((len(codes), *weights.shape[1:]), np.float32)
    square = np.full(len(codes), 1e-9, np.float32)
    for index, weight in _subsequences(codes):
        total += np.einsum("ij...,ij->i...", weights[index], weight)
        square += np.einsum("ij,ij->i", weight, weight)
    return total / np.sqrt(square).reshape(-1, *[1] * (weights.ndim - 1))


def kernel_products(words: list[str], weights: np.ndarray) -> np.ndarray:
    """Inner product of each word's unit vector with ``weights`` (BUCKETS or
    BUCKETS x n); the greatest over a very long word's parts."""
    out = np.zeros((len(words), *weights.shape[1:]), np.float32)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    longest = WIDTHS[-1]
    for shorter, width in zip((0, *WIDTHS), WIDTHS, strict=False):
        for chosen in np.array_split(at := np.flatnonzero((lengths > shorter) & (lengths <= width)), 1 + len(at) // 4096):
            if len(chosen):
                out[chosen] = _project(_codes([words[i] for i in chosen], width), weights)
    for i in np.flatnonzero(lengths > longest):
        parts = [words[i][k : k + longest] for k in range(0, lengths[i] - REACH, longest - REACH)]
        for k in range(0, len(parts), 4096):
            best = _project(_codes(parts[k : k + 4096], longest), weights).max(0)
            out[i] = np.maximum(out[i], best) if k else best
    return out


def _vectors(words: list[str]) -> np.ndarray:
    """BUCKETS x words: the unit vectors of a few short words."""
    out = np.zeros((BUCKETS, len(words)), np.float32)
    square = np.full(len(words), 1e-9, np.float32)
    for index, weight in _subsequences(_codes(words, WIDTHS[-1])):
        np.add.at(out, (index, np.arange(len(words))[:, None]), weight)
        square += np.einsum("ij,ij->i", weight, weight)
    return out / np.sqrt(square)


class ToxicityModel(NamedTuple):
    """``kernel`` holds the machine's weight for each hashed subsequence."""

    kernel: np.ndarray
    calibration: np.ndarray
    offset: float


def evidence(texts: list[set[str]], kernel: np.ndarray) -> np.ndarray:
    """For each text, its greatest word scores and how many words pass each level."""
    vocabulary = list(set().union(*texts))
    score = dict(zip(vocabulary, kernel_products(vocabulary, kernel).tolist(), strict=True))
    out = np.zeros((len(texts), EVIDENCE))
    for row, words in zip(out, texts, strict=True):
        high = sorted((s for s in map(score.__getitem__, words) if s > 0), reverse=True)
        row[: min(TOP, len(high))] = high[:TOP]
        row[TOP:-1] = [np.log1p(sum(s > level for s in high)) for level in LEVELS]
        row[-1] = np.log1p(len(words)) / 4
    return out


def train(texts: list[str], toxic: list[int], landmarks: int = 96, turns: int = 3) -> ToxicityModel:
    """Fit on labelled texts held in memory."""
    bags = [words_of(text) for text in texts]
    labels = np.array(toxic, bool)
    share = float(labels.mean()) if len(labels) else 0.0
    if not 0 < share < 1:
        odds = np.log(max(share, 1e-9) / max(1 - share, 1e-9))
        return ToxicityModel(np.zeros(BUCKETS, np.float32), np.zeros(EVIDENCE), float(odds))
    bad, good = Counter(), Counter()
    for words, label in zip(bags, labels, strict=True):
        (bad if label else good).update(words)
    n_bad, n_good = labels.sum(), (~labels).sum()
    lift = {
        w: np.log((n + 0.5) / (n_bad + 1)) - np.log((good[w] + 0.5) / (n_good + 1))
        for w, n in bad.items()
        if len(w) > 3
    }
    telling = sorted(lift, key=lambda w: (-lift[w] * min(bad[w], 20), w))[: landmarks // 2]
    frequent = [w for w, _ in sorted(good.items(), key=lambda x: (-x[1], x[0])) if len(w) > 3]
    chosen = telling + [w for w in frequent[:landmarks] if w not in telling][: landmarks - len(telling)]

    vectors = _vectors(chosen)
    values, basis = np.linalg.eigh(vectors.T @ vectors)
    keep = values > 1e-3 * values[-1]
    spread = (vectors @ (basis[:, keep] / np.sqrt(values[keep]))).astype(np.float32)

    witness = {w for w in telling if lift[w] > 1}
    clean = frequent[:CLEAN_WORDS]
    for _ in range(turns):
        positive = sorted(witness)
        clean = [w for w in clean if w not in witness]
        x = kernel_products(positive + clean, spread)
        weight = [min(bad[w], 50) for w in positive] + [min(good[w], 50) for w in clean]
        sign = np.r_[np.ones(len(positive)), -np.ones(len(clean))]
        machine, bias = fit_svm(x, sign, np.array(weight))
        kernel = (spread @ machine).astype(np.float32)
        score = dict(zip(bad, kernel_products(list(bad), kernel).tolist(), strict=True))
        witness = {max(words, key=lambda w: (score[w], w)) for words, y in zip(bags, labels, strict=True) if y and words}
        witness = {w for w in witness if score[w] + bias > 0 and lift.get(w, 0) > 0} or set(positive)
        hard = kernel_products(frequent, kernel)
        clean = frequent[: CLEAN_WORDS // 2] + [frequent[i] for i in np.argsort(-hard, kind="stable")[: CLEAN_WORDS // 2]]
        clean = list(dict.fromkeys(clean))
    tops = evidence(bags, kernel)
    calibration, offset = fit_logistic(tops, labels.astype(float), penalty=1e-6, steps=2000)
    return ToxicityModel(kernel, calibration, offset)


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 5000) -> ToxicityModel:
    """Fit on the documents of ``labels`` (doc_id, toxic).

    At most ``rows`` labels take part, chosen by a hash of their ids, because
    the machine is trained in the driver's memory. Labels that are null are left out.
    """
    known = labels.where("toxic is not null and doc_id is not null").select(F.col("doc_id").alias("_id"), "toxic")
    sample = known.orderBy(F.xxhash64("_id"), "_id", "toxic").limit(rows)
    joined = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_id"))
    found = sorted((r.doc_id, r.toxic, r.text or "") for r in joined.select("doc_id", "toxic", "text").collect())
    return train([text for _, _, text in found], [label for _, label, _ in found])


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``toxicity``: how likely, from 0 to 1, a reader would call the text toxic."""

    def compute(texts: list[str]) -> list[pa.Array]:
        margins = []
        for start in range(0, len(texts), 256):
            found = evidence([words_of(text) for text in texts[start : start + 256]], model.kernel)
            margins.append(found @ model.calibration + model.offset)
        margin = np.clip(np.concatenate(margins) if margins else np.zeros(0), -40, 40)
        return [pa.array(1 / (1 + np.exp(-margin)), pa.float64())]

    return add_columns(docs, "toxicity double", compute, keep)


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in five, by its id, is kept from training to measure accuracy."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its toxicity, the verdict at one half, and whether its label was held out."""
    docs = read(spark, tables_dir, "documents", "doc_id", "text")
    model = fit_toxicity(docs, read(spark, tables_dir, "labels", "doc_id", "toxic").where(~held_out()))
    return score_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
