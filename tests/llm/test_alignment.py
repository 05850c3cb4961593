"""Token alignment against whole-text encoding and a search of every pair of tokens."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders

from floodsense.llm import alignment

PIECES = ["a", "b", " ", "  ", "\n", "\t", "é", "▁", "\x00", "\x1c", "\x85", "\xa0", "'s", "12", "😀", "<s>", "<0x41>"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return [os.path.join(folder, name) for name in (alignment.BYTE_LEVEL_FILE, alignment.PIECE_FILE)]


def expected(texts, files):
    """Figures and groups of each text, from one encoding of each whole text."""
    a_side, b_side = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a_side.encode_special_tokens = True
    b_bytes = alignment.PieceTokens(files[1]).spelling
    a_bytes = alignment.ByteLevelTokens(files[0]).spelling
    links, groups, sizes = [], [], []
    for text in texts:
        a = a_side.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        assert not text or decoders.ByteLevel().decode([a_side.id_to_token(i) for i in a]) == f" {text}"
        if text and b"".join(b_bytes[i] for i in b) != f" {text}".encode():
            a = b = []
        a_ends, b_ends = (list(accumulate(len(of[i]) for i in ids)) for of, ids in ((a_bytes, a), (b_bytes, b)))
        links.append([(x, y) for x, i in zip(a, a_ends) for y, k in zip(b, b_ends) if i == k])
        parts, start = [], 0
        for end in sorted(set(a_ends) & set(b_ends)):
            sides = (",".join(str(i) for i, e in zip(ids, ends) if start < e <= end) for ids, ends in ((a, a_ends), (b, b_ends)))
            parts.append("|".join(sides))
            start = end
        groups.append(";".join(parts) or None)
        sizes.append((len(a), len(b), len(parts)))
    times = Counter(link for row in links for link in row)
    best = {b: max(n for (_, other), n in times.items() if other == b) for _, b in times}
    return [
        (*size, sum(times[link] == best[link[1]] for link in row), sum(times[link] for link in row), group)
        for size, row, group in zip(sizes, links, groups)
    ]


def test_alignment_equals_whole_texts(spark, files):
    draw = random.Random(5)
    texts = ["".join(draw.choices(PIECES, k=draw.randint(1, 12))) for _ in range(300)]
    texts += [None, "", " ", "same words same words", "same words same words", "<|endoftext|>", "x" * 11_000 + " end "]
    rows = [(i, text, "kept", 7) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_a long").repartition(3)
    got = {row.doc_id: row for row in alignment.align_documents(docs, *files).collect()}
    columns = ["n_a", "n_b", "n_groups", "n_best", "count_sum", "groups"]
    assert [tuple(got[i][c] for c in columns) for i in range(len(texts))] == expected(texts, files)
    assert got[0].lang == "kept" and got[0].text == texts[0]


def test_empty_table_and_repeated_rows(spark, files):
    assert alignment.align_documents(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0
    docs = spark.createDataFrame([(None, "ab"), (1, "ab"), (1, "ab")], "doc_id long, text string")
    assert {row.count_sum for row in alignment.align_documents(docs, *files).collect()} == {3}


def test_texts_are_made_and_tokenized_once(spark, files):
    made = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def text(number):
        made.add(1)
        return f"text {number}"

    docs = spark.range(6).select(F.col("id").alias("doc_id"), text("id").alias("text"))
    assert alignment.align_documents(docs, *files).select("doc_id", "count_sum", "groups").toArrow().num_rows == 6
    assert made.value == 6


def test_only_wanted_columns_are_kept(spark, files):
    docs = spark.createDataFrame([(1, "one two", 5), (2, None, 6)], "doc_id long, text string, _n long")
    whole = alignment.align_documents(docs, *files)
    size = F.length("groups").alias("size")
    some = alignment.align_documents(docs, *files, keep=["doc_id", size])
    assert some.columns == ["doc_id", "size", "n_best", "count_sum"]
    assert sorted(some.collect()) == sorted(whole.select("doc_id", size, "n_best", "count_sum").collect())


def test_report_gives_digests(spark, files, scratch):
    spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = {row.doc_id: row for row in alignment.alignment_report(spark, scratch).collect()}
    groups = expected(["one two"], files)[0][-1]
    assert rows[1].groups_sha256 == hashlib.sha256(groups.encode()).hexdigest()
    assert tuple(rows[2]) == (2, 0, 0, 0, 0, 0, 0, "")


def test_memory_of_stretches_is_bounded(spark, files, monkeypatch):
    texts = [f"{word} {word}" for word in ("one", "two", "three", "one", "two")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    whole = sorted(alignment.align_documents(docs, *files).collect())
    monkeypatch.setattr(alignment, "MOST", 1)
    monkeypatch.setattr(alignment, "BLOCK", 1)
    assert sorted(alignment.align_documents(docs, *files).collect()) == whole
