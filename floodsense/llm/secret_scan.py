"""Find credentials in text with an inverted index of trigrams.

Every rule is a regular expression. Most need some fixed text ("AKIA",
"token", "PRIVATE KEY"), so a document can only match if it holds certain
trigrams. ``trigram_query`` reads those off the expression. The index lists,
for each such trigram, the documents that hold it; intersecting the lists
gives the few documents worth running the expression on. A rule without
fixed text, such as a run of hex digits, runs on every document.

Everything is built-in Spark expressions. The candidates are written to the
shared folder first, so Spark knows their size when it plans the join back to
the texts.

Null text counts as empty and yields no spans. Repeated rows, repeated ids
and null ids each keep their own result. Offsets count code points; ends are
exclusive.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from re import _constants as ops
from re import _parser as regex_parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodsense.llm.common import count_kind, read, row_key, spans_text, stage


class Rule(NamedTuple):
    """``pattern`` marks a secret when its ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
#: What may stand between the lines of a key file, also where text quotes or escapes it.
_BREAK = r"""(?:[\x20\t\r\n"'>]|\\+[nrt])"""
#: The rest of a key file after its first line: all up to the END line or, where that
#: is missing, the lines of base64. Possessive, as Java's stack limits other repeats of groups.
_KEY_BODY = (
    r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,30}PRIVATE KEY-----"
    rf"|(?:{_BREAK}*+(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+"
    rf"(?:{_BREAK}*+(?:[A-Za-z0-9+/]{{24,}}+={{0,2}}+|[A-Za-z0-9+/]++={{0,2}}+(?![\x20\t\"']*+[^\x20\t\"'\r\n\\])))*+)"
)
#: Public formats of service tokens and key files.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----" + _KEY_BODY),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
RULES = BASE_RULES + FORMAT_RULES

#: Up to so many fixed texts are spelled out for one stretch of an expression.
MOST_TEXTS = 64

#: All of a query's clauses must hold; a clause holds if all trigrams of one of its sets occur.
Query = list[set[frozenset[str]]]


def _trigrams(text: str) -> frozenset[str]:
    return frozenset(text[i : i + 3] for i in range(len(text) - 2))


def _fixed_texts(item) -> set[str] | None:
    """All lower-case texts that a part of an expression can match, if they are few."""
    kind, value = item
    if kind is ops.LITERAL:
        return {chr(value).lower()}
    if kind is ops.IN:
        letters = [_fixed_texts(x) for x in value]
        return None if None in letters or len(letters) > 8 else set().union(*letters)
    if kind is ops.BRANCH:
        branches = [_joined_texts(x) for x in value[1]]
        return None if None in branches else set().union(*branches)
    if kind is ops.SUBPATTERN:
        return _joined_texts(value[3])
    if kind is ops.MAX_REPEAT and value[1] == 1:
        once = _joined_texts(value[2])
        return None if once is None else once | ({""} if value[0] == 0 else set())
    return None


def _joined_texts(items) -> set[str] | None:
    texts = {""}
    for item in items:
        more = _fixed_texts(item)
        if more is None or len(texts) * len(more) > MOST_TEXTS:
            return None
        texts = {a + b for a, b in product(texts, more)}
    return texts


def trigram_query(pattern: str) -> Query:
    """The trigrams that any text matching ``pattern`` must hold, case ignored.

    Empty if the expression has no fixed text of three characters.
    """
    clauses: Query = []

    def close(texts: set[str]) -> None:
        if min(map(len, texts)) >= 3:
            sets = {_trigrams(text) for text in texts}
            clauses.append({s for s in sets if not any(other < s for other in sets)})

    texts = {""}
    for item in regex_parser.parse(pattern):
        more = _fixed_texts(item)
        if more is None or len(texts) * len(more) > MOST_TEXTS:
            close(texts)
            texts = more if more and len(more) <= MOST_TEXTS else {""}
        else:
            texts = {a + b for a, b in product(texts, more)}
    close(texts)
    return clauses


def _keyed(docs: DataFrame) -> DataFrame:
    """Adds the key that tells rows apart: two rows share it only if they are equal."""
    return docs.withColumns({"_text": F.coalesce("text", F.lit("")), "_row": row_key()})


def trigram_index(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Postings (trigram, doc_id, _row) for the trigrams that some rule asks for."""
    wanted = sorted({t for r in rules for clause in trigram_query(r.pattern) for s in clause for t in s})
    low = _keyed(docs).select("doc_id", "_row", F.lower("_text").alias("low"))
    held = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in wanted]))
    return low.select(F.explode(held).alias("trigram"), "doc_id", "_row")


def candidates(index: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, _row, kinds): documents that hold the trigrams a rule asks for."""

    def holds(query: Query) -> Column:
        any_of = [
            reduce(Column.__or__, [F.size(F.array_except(F.lit(sorted(s)), "held")) == 0 for s in clause])
            for clause in query
        ]
        return reduce(Column.__and__, any_of)

    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    kinds = F.array_compact(F.array(*[F.when(holds(q), F.lit(kind)) for kind, q in queries.items() if q]))
    held = index.groupBy("doc_id", "_row").agg(F.collect_set("trigram").alias("held"))
    return held.select("doc_id", "_row", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _spans(rule: Rule, place: int) -> Column:
    """The rule's matches in ``_text``: the text is split at them, so that the
    lengths of pieces and matches add up to the offsets."""
    pattern = F.lit(rule.pattern)
    matches = F.arrays_zip(
        F.split("_text", rule.pattern, -1).alias("before"),
        F.regexp_extract_all("_text", pattern, F.lit(0)).alias("whole"),
        F.regexp_extract_all("_text", pattern, F.lit(rule.group)).alias("secret"),
    )
    nothing = F.lit(None).cast("array<struct<start:long,place:int,end:long,kind:string>>")
    none = F.coalesce(nothing, F.array().cast("array<struct<start:long,place:int,end:long,kind:string>>"))

    def step(state: Column, match: Column) -> Column:
        start = state["at"] + F.length(match["before"])
        end = start + F.length(match["whole"])
        span = F.struct(
            start.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(rule.kind).alias("kind")
        )
        found = F.length(match["secret"]) >= rule.least
        return F.struct(
            end.alias("at"), F.when(found, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans")
        )

    start = F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans"))
    spans = F.aggregate(matches, start, step, lambda state: state["spans"])
    return F.when(F.col("_text").rlike(rule.pattern), spans).otherwise(none)


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` (doc_id, text and any others) with ``secret_spans``, in order of
    start, then of the rules. A column of that name is replaced."""
    docs = docs.drop("secret_spans")
    indexed = [rule for rule in rules if trigram_query(rule.pattern)]
    place = {rule.kind: i for i, rule in enumerate(rules)}
    rows = _keyed(docs)

    worth = stage(candidates(trigram_index(docs, rules), rules), "secret-candidates")
    worth = worth.select(F.col("doc_id").alias("_id"), F.col("_row").alias("_key"), "kinds")
    hits = rows.select("doc_id", "_row", "_text").join(
        worth, (F.col("_row") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    )
    verified = [F.when(F.array_contains("kinds", r.kind), _spans(r, place[r.kind])) for r in indexed]
    found = hits.select("_id", "_key", F.flatten(F.array_compact(F.array(*verified))).alias("_found"))
    found = found.where(F.size("_found") > 0).dropDuplicates(["_id", "_key"])

    scanned = [_spans(rule, place[rule.kind]) for rule in rules if rule not in indexed]
    rows = rows.withColumn("_scanned", F.flatten(F.array(*scanned)) if scanned else F.lit(None))
    joined = rows.join(
        found, (F.col("_row") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left"
    )
    spans = F.array_sort(F.flatten(F.array_compact(F.array("_scanned", "_found"))))
    spans = F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return joined.select(*docs.columns, spans.alias("secret_spans"))


def redact(docs: DataFrame, mark: str = "<secret>") -> DataFrame:
    """Replace each secret of ``scan_secrets``'s result by ``mark``; overlapping ones by one mark."""
    text = F.coalesce("text", F.lit(""))

    def step(state: Column, span: Column) -> Column:
        kept = F.substr(text, state["at"] + 1, span["start"] - state["at"])
        apart = span["start"] >= state["at"]
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(apart, F.concat(state["text"], kept, F.lit(mark))).otherwise(state["text"]).alias("text"),
        )

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text"))
    clean = F.aggregate(
        "secret_spans", start, step, lambda s: F.concat(s["text"], F.substr(text, s["at"] + 1, F.length(text)))
    )
    return docs.withColumn("text", F.when(F.size("secret_spans") > 0, clean).otherwise(F.col("text"))).drop("secret_spans")


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many assignments, access keys and hex strings look like
    credentials, a digest of those spans, and the spans of every rule."""
    found = scan_secrets(read(spark, tables_dir, "documents", "doc_id", "text"))
    kinds = [rule.kind for rule in BASE_RULES]
    base = F.filter("secret_spans", lambda s: s["kind"].isin(kinds))
    return found.select(
        "doc_id",
        *[count_kind(base, kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(spans_text(base), 256).alias("base_sha256"),
        spans_text(F.col("secret_spans")).alias("spans"),
    )
