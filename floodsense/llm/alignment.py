"""Align the tokens that two tokenizers cut the same texts into.

Both cut a text into byte ranges. All ranges are sorted by their start; a new
group begins wherever a start reaches the furthest end so far, so a group is a
shortest stretch that both tokenizers end together. The last token of each
side in a group form a link; how often a pair of ids is linked over all
documents tells which token of one vocabulary stands for which of the other.

Neither tokenizer joins characters across the start of a single space between
two visible characters, so texts are cut there and each distinct stretch is
aligned once per task. Every text is tokenized once: its links are written
down, counted over all documents and then rated. A pair of linked ids ends
alike, one being a suffix of the other: the table of pairs is bounded by the
two vocabularies, however large the corpus.

A text that is null, empty, or not spelled exactly by both tokenizers (one that
holds U+2581, say) has no tokens. Each row is a document, repeated ones too.
Other columns are kept; columns named like the results are replaced.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from floodsense.llm.common import add_columns, read, stage

BYTE_LEVEL_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: How byte-level vocabularies of this kind cut a text before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A single space between visible characters, where texts are cut into stretches.
SEAM = re.compile(r" (?=\S)(?<=\S )")
#: Stretches of so many characters go to the slower encoder, which takes any length.
LONG = 10_000
#: Stretches of fewer than SHORT characters are encoded so many at a time; together they stay below LONG.
SHORT, TOGETHER = 50, 100
#: Characters aligned at a time, and distinct stretches remembered: they bound a task's memory.
BLOCK, MOST = 2_000_000, 400_000
#: Documents whose links are rated at a time.
ROWS = 1_000
#: A link is one number: the A id times 2 ** ID_BITS, plus the B id.
ID_BITS = 32
COUNTS = "a_id int, b_id int, links long"
ALIGNED = "n_a long, n_b long, n_groups long, groups string, _links binary"
RATED = "n_best long, count_sum long"


class ByteLevelTokens:
    """A byte-level BPE vocabulary (``tokenizers`` JSON) whose ids follow its merges."""

    def __init__(self, path: str):
        self.any_length = Tokenizer.from_file(path)
        self.any_length.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        # visible Latin-1 characters stand for their own byte, those from U+0100 for the other bytes in order
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [byte for byte in range(0x100) if byte not in visible]
        byte_of = {chr(byte): byte for byte in visible} | {chr(0x100 + i): byte for i, byte in enumerate(others)}
        self.spelling = {number: bytes(map(byte_of.get, token)) for token, number in vocabulary.items()}
        ranks = {spelled: number for number, spelled in self.spelling.items()}
        self.short = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, stretches: list[str]) -> list[list[int]]:
        return [
            self.short.encode_ordinary(f" {text}")
            if len(text) < LONG
            else self.any_length.encode(f" {text}", add_special_tokens=False).ids
            for text in stretches
        ]


class PieceTokens:
    """A sentencepiece model, which puts the space before a text itself."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.spelling = {
            number: bytes([int(piece[3:-1], 16)])
            if self.model.is_byte(number)
            else piece.replace("▁", " ").encode()
            for number, piece in enumerate(map(self.model.id_to_piece, range(self.model.get_piece_size())))
        }

    def encode(self, stretches: list[str]) -> list[list[int]]:
        return self.model.encode(stretches, num_threads=1)


def coalesce(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The group of each range: groups part where a start reaches the furthest end before it."""
    order = np.lexsort((end, start))
    reach = np.maximum.accumulate(end[order])
    group = np.zeros(len(start), np.int64)
    group[order[1:]] = np.cumsum(start[order][1:] >= reach[:-1])
    return group


def _parts(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over consecutive parts, which may be empty, up to each of ``ends``."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, axis=0)])
    return np.diff(total[ends], axis=0, prepend=total[:1])


class Aligner:
    """Aligns distinct stretches of text and remembers them.

    ``links`` holds the linked pairs of all stretches in order, ``sizes`` the
    numbers of A tokens, B tokens and groups of each, ``groups`` their text.
    """

    def __init__(self, a_file: str, b_file: str):
        self.a, self.b = ByteLevelTokens(a_file), PieceTokens(b_file)
        most = max(max(self.a.spelling), len(self.b.spelling)) + 1
        self.length_a = np.array([len(self.a.spelling.get(i, b"")) for i in range(most)])
        self.length_b = np.array([len(self.b.spelling.get(i, b"")) for i in range(most)])
        self.names = pa.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(most)])
        self.most = most
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.inexact: set[int] = set()
        self.groups: list[str] = []
        self.sizes, self.links = [np.zeros((0, 3), np.int64)], [np.zeros(0, np.int64)]

    def encode(self, texts: list[str]) -> tuple[list[bool], list[list[int]], list[list[int]]]:
        """Which of ``texts`` both tokenizers spell exactly, and the A and B ids of those."""
        exact, sides = [True] * len(texts), []
        for tokens in (self.a, self.b):
            ids = tokens.encode(texts)
            spelled = tokens.spelling.__getitem__
            exact = [
                fits and b"".join(map(spelled, row)) == f" {text}".encode()
                for fits, row, text in zip(exact, ids, texts)
            ]
            sides.append(ids)
        return exact, *(list(compress(ids, exact)) for ids in sides)

    def learn(self, stretches: list[str]) -> None:
        """Align ``stretches``, none of which is known yet."""
        # a blank at either end would meet the space that joins two stretches
        joins = [0 < len(text) < SHORT and text == text.strip() for text in stretches]
        short = list(compress(stretches, joins))
        runs = [short[i : i + TOGETHER] for i in range(0, len(short), TOGETHER)]
        exact, a_runs, b_runs = self.encode([" ".join(run) for run in runs])
        single = [text for text, fits in zip(stretches, joins) if not fits]
        single += chain.from_iterable(run for run, fits in zip(runs, exact) if not fits)
        fits, a_single, b_single = self.encode(single)
        spelled = [*chain.from_iterable(compress(runs, exact)), *compress(single, fits)]
        inexact = [text for text, fit in zip(single, fits) if not fit]

        first = len(self.known)
        self.known.update(zip(chain(spelled, inexact), range(first, first + len(stretches))))
        self.inexact.update(range(first + len(spelled), first + len(stretches)))
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (a_runs + a_single, b_runs + b_single))

        length = np.concatenate([self.length_a[a], self.length_b[b]])
        end = np.concatenate([np.cumsum(length[: len(a)]), np.cumsum(length[len(a) :])])
        group = coalesce(end - length, end)
        size = np.zeros(len(stretches), np.int64)
        size[: len(spelled)] = [len(text.encode()) + 1 for text in spelled]
        n_a, n_b = (
            np.diff(np.searchsorted(side, np.cumsum(size), "right"), prepend=0) for side in (end[: len(a)], end[len(a) :])
        )
        of_a, of_b = group[: len(a)], group[len(a) :]
        last_a, last_b = (np.flatnonzero(np.diff(side, append=-1)) for side in (of_a, of_b))
        self.links.append((a[last_a] << ID_BITS) + b[last_b])
        is_last = np.zeros(len(a), np.int64)
        is_last[last_a] = 1
        n_groups = _parts(is_last, np.cumsum(n_a))
        self.sizes.append(np.stack([n_a, n_b, n_groups], axis=1))

        # every group's A tokens, then its B tokens, each with the mark that follows it
        side = 2 * group
        side[len(a) :] += 1
        order = np.argsort(side, kind="stable")
        side = side[order]
        mark = np.minimum(np.diff(side, append=side[-1:]), 1) * (1 + side % 2)
        ends = np.cumsum(n_a + n_b)
        mark[ends[n_a > 0] - 1] = 3
        names = self.names.take(pa.array(mark * self.most + np.concatenate([a, b])[order]))
        parts = pa.ListArray.from_arrays(pa.array([0, *ends.tolist()], pa.int32()), names)
        self.groups += pc.binary_join(parts, "").to_numpy(zero_copy_only=False).tolist()

    def find(self, texts: list[str]) -> list[list[int]]:
        """The numbers of each text's stretches; none for texts without tokens."""
        cut = [SEAM.split(text) if text else [] for text in texts]
        new = list(set(chain.from_iterable(cut)) - self.known.keys())
        if new:
            self.learn(new)
        found = [list(map(self.known.__getitem__, stretches)) for stretches in cut]
        return [row if self.inexact.isdisjoint(row) else [] for row in found] if self.inexact else found

    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """``sizes`` and ``links`` of all known stretches."""
        self.sizes, self.links = [np.concatenate(self.sizes)], [np.concatenate(self.links)]
        return self.sizes[0], self.links[0]


def _blocks(texts: list[str]) -> Iterator[list[str]]:
    """``texts`` in order, in lists of about BLOCK characters."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def _align_texts(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """``docs`` with the tokens, groups and links of each text, which need no other text."""
    aligner = None

    def compute(texts: list[str]) -> list[pa.Array]:
        nonlocal aligner
        aligner = aligner or Aligner(a_file, b_file)
        sums, groups, linked = [np.zeros((0, 3), np.int64)], [], [np.zeros(0, np.int64)]
        for block in _blocks(texts):
            found = aligner.find(block)
            sizes, links = aligner.table()
            rows = np.fromiter(chain.from_iterable(found), np.int64)
            sums.append(_parts(sizes[rows], np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))))
            groups += [";".join(map(aligner.groups.__getitem__, row)) if row else None for row in found]
            # the links of a stretch stand side by side, up to its end
            n_links, end = sizes[rows, 2], np.cumsum(sizes[:, 2])[rows]
            linked.append(links[np.repeat(end - np.cumsum(n_links), n_links) + np.arange(n_links.sum())])
            if len(aligner.known) > MOST:
                aligner.clear()
        sums = np.concatenate(sums)
        ends = np.cumsum(np.append(0, 8 * sums[:, 2])).astype(np.int32)
        parts = [None, pa.py_buffer(ends), pa.py_buffer(np.concatenate(linked))]
        links = pa.Array.from_buffers(pa.binary(), len(texts), parts)
        return [*map(pa.array, sums.T), pa.array(groups, pa.string()), links]

    return add_columns(docs, ALIGNED, compute, most=ROWS)


def _few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray]]:
    """Parts of ``batches``, whose last column holds links: each with that column and all its links in order."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            held = part.column(part.num_columns - 1)
            yield part, held, np.frombuffer(b"".join(held.to_pylist()), np.int64)


def count_links(aligned: DataFrame) -> DataFrame:
    """(a_id, b_id, links): how often each pair of ids is linked in ``aligned`` (_links)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, links in _few_rows(batches):
            pairs, times = np.unique(links, return_counts=True)
            a, b = pairs >> ID_BITS, pairs & ((1 << ID_BITS) - 1)
            columns = [pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(times, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["a_id", "b_id", "links"])

    return aligned.select("_links").mapInArrow(run, COUNTS).groupBy("a_id", "b_id").agg(F.sum("links").alias("links"))


def _rate_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with sums over each document's links in place of its last column, the links."""
    counts = count_links(aligned).toArrow()
    a, b, times = (counts.column(name).to_numpy().astype(np.int64) for name in ("a_id", "b_id", "links"))
    highest = np.zeros(b.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, b, times)
    pairs = (a << ID_BITS) + b
    order = np.argsort(pairs)
    pairs, ratings = pairs[order], np.stack([times == highest[b], times], axis=1)[order]
    result = StructType(aligned.schema.fields[:-1] + StructType.fromDDL(RATED).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, held, links in _few_rows(batches):
            ends = np.cumsum(pc.binary_length(held).to_numpy()) // 8
            sums = _parts(ratings[np.searchsorted(pairs, links)], ends)
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], *map(pa.array, sums.T)], result.names)

    return aligned.mapInArrow(run, result)


def align_documents(
    docs: DataFrame, a_file: str, b_file: str, keep: list[str | Column] | None = None
) -> DataFrame:
    """``docs`` with the aligned tokens of each text.

    ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3``, null without tokens;
    ``n_a``, ``n_b`` and ``n_groups`` count tokens and groups, which have one
    link each. ``count_sum`` adds up how often the corpus links each linked
    pair; ``n_best`` counts the links that no other link of their B id exceeds.

    All columns are written to the cluster's shared folder on the way. ``keep``
    names those that are needed, or what to make of them, for less to write;
    ``n_best`` and ``count_sum`` always follow. The tokenizer files must be
    readable by every executor.
    """
    aligned = _align_texts(docs.drop("n_best", "count_sum"), a_file, b_file)
    if keep:
        return _rate_links(stage(aligned.select(*keep, "_links"), "token-links"))
    results = ["n_a", "n_b", "n_groups", "n_best", "count_sum", "groups"]
    others = [c for c in docs.columns if c not in results]
    return _rate_links(stage(aligned, "token-links")).select(*others, *results)


def alignment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment of a byte-level and a piece tokenizer, both in the folder TOKENIZER_DIR, over all documents."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_LEVEL_FILE, PIECE_FILE)]
    digest = F.coalesce(F.sha2("groups", 256), F.lit("")).alias("groups_sha256")
    docs = read(spark, tables_dir, "documents", "doc_id", "text")
    aligned = align_documents(docs, *files, keep=["doc_id", "n_a", "n_b", "n_groups", digest])
    links = F.col("n_groups").alias("n_links")
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", links, "n_best", "count_sum", "groups_sha256")
