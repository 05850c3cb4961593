"""Shared lines and ranked search against plain loops over small texts made up for these tests."""

import hashlib
import math
import re
from collections import Counter

import pytest

from floodsense.llm import lexical_search, line_dedup

DOCS = "doc_id long, text string"
UPPER = {code: code + 32 for code in range(65, 91)}
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def without_shared_lines(rows, documents):
    keys = [[line.strip(" \t\n\x0b\x0c\r").translate(UPPER) for line in (text or "").split("\n")] for _, text in rows]
    holding = Counter(key for row in keys for key in set(row))
    result = []
    for (doc_id, text), row in zip(rows, keys):
        kept = [line for line, key in zip((text or "").split("\n"), row) if not key or holding[key] < documents]
        result.append((doc_id, "\n".join(kept), len(row), len(row) - len(kept)))
    return sorted(result, key=repr)


LINES = [
    (1, "Menu\nown é\n\n menu \r\n"),
    (2, "MENU\nÉ\nfooter"),
    (3, "menu\x0b\né\nFooter\nfooter"),
    (4, None),
    (5, ""),
    (None, "footer\nmenu"),
    (6, "other\n" * 3000 + "menu"),
    (7, "same"),
    (7, "same"),
    (8, " \n\t"),
]


@pytest.mark.parametrize("share", [1, 20_000])  # no line is broadcast, or all are
@pytest.mark.parametrize("documents", [1, 2, 3, 5])
def test_shared_lines_equal_a_plain_loop(spark, monkeypatch, share, documents):
    monkeypatch.setattr(line_dedup, "SHARE", share)
    docs = spark.createDataFrame([(*row, "x", 1) for row in LINES], f"{DOCS}, lang string, n_lines int")
    got = line_dedup.drop_shared_lines(docs, documents)
    assert got.columns == ["doc_id", "text", "lang", "n_lines", "n_dropped"]
    assert sorted(map(tuple, got.drop("lang").collect()), key=repr) == without_shared_lines(LINES, documents)


def test_shared_line_report(spark, scratch):
    rows = [(i, f"own {i}\nLicence") for i in range(10)] + [(10, "own 1\n")]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    got = {row.doc_id: tuple(row)[1:] for row in line_dedup.shared_line_report(spark, scratch).collect()}
    assert got[3] == (2, 1, hashlib.sha256(b"own 3").hexdigest())
    assert got[10] == (2, 0, hashlib.sha256(b"own 1\n").hexdigest())
    empty = spark.createDataFrame([], DOCS)
    assert line_dedup.drop_shared_lines(empty).count() == 0


def ranked(docs, items, best):
    terms = [Counter(TERM.findall((text or "").translate(UPPER))) for _, text in docs]
    n_docs, n_all = sum(map(bool, terms)), sum(map(Counter.total, terms))
    rows = []
    for item_id in {item for item, _ in items}:
        wanted = {t for item, text in items if item == item_id for t in TERM.findall((text or "").translate(UPPER))}
        scores = []
        for (doc_id, _), tf in zip(docs, terms):
            length = 50 + 50 * tf.total() * n_docs // max(n_all, 1)
            score = 0
            for term in wanted & tf.keys():
                holding = sum(term in other for other in terms)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))
                score += weight * (1_000_000_000 * tf[term] // (1000 * tf[term] + 20 * length))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        places = enumerate(sorted(scores, key=lambda row: (row[0], row[1], row[2] or 0))[:best], 1)
        rows += [(item_id, place, doc_id, -score) for place, (score, _, doc_id) in places]
    return sorted(rows, key=repr)


TEXTS = [
    (1, "Tea, tea and TEA: 12 cups"),
    (2, "tea\x00tea-and_cups"),
    (3, None),
    (4, ""),
    (5, "Été été tea's"),
    (6, "cups " * 4000 + "tea"),
    (7, "tea and cups"),
    (None, "tea and cups"),
    (7, "tea and cups"),
    (8, "..."),
    (9, "teapot andes"),
]
ITEMS = [(1, "Tea and cups?"), (2, "Été"), (3, "nothing shared"), (4, None), (1, "12"), (None, "andes, tea")]


@pytest.mark.parametrize("block_terms", [1, 50_000])
@pytest.mark.parametrize("best", [2, 50])
def test_search_equals_scoring_every_pair(spark, monkeypatch, block_terms, best):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(lexical_search, "HELD", 3)
    monkeypatch.setattr(lexical_search, "ROWS", 2)
    docs = spark.createDataFrame(TEXTS, DOCS).repartition(3)
    got = lexical_search.search(docs, spark.createDataFrame(ITEMS, "item_id long, text string"), best)
    assert sorted(map(tuple, got.collect()), key=repr) == ranked(TEXTS, ITEMS, best)


def test_search_without_documents_or_questions(spark):
    none, some = spark.createDataFrame([], DOCS), spark.createDataFrame(TEXTS, DOCS)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert lexical_search.search(none, items).count() == 0
    assert lexical_search.search(some, items.limit(0)).count() == 0


def test_search_report(spark, scratch):
    spark.createDataFrame(TEXTS, DOCS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert sorted(map(tuple, lexical_search.search_report(spark, scratch).collect()), key=repr) == ranked(TEXTS, ITEMS, 50)
