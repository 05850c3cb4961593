"""Access-log parsing as built-in Spark expressions.

A line is accepted when it contains the pattern below anywhere (Java
``Matcher.find`` semantics, which ``regexp_extract`` and ``rlike`` share),
its bracketed time is a real date-time, the status fits a 32-bit integer
and the size a 64-bit one. Everything runs JVM-side inside whole-stage
code generation; no Python touches a row.

Lines that fail are not dropped silently: ``with_parse_result`` attaches a
``reason`` (``no_match``, ``bad_timestamp`` or ``bad_number``, the first
that applies) so callers can split good events from a quarantine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The accepted line: client, identity and user as literal dashes, [time],
# "request", status, size, a "-" referrer and "user agent".
ACCESS_LOG_PATTERN = r'([\d.]+) - - \[(.*?)\] "(.*?)" (\d+) (\d+) "-" "(.*?)"'

# The bracketed time: day/English month abbreviation/year:hour:minute:second
# and a +hhmm or -hhmm offset. Spark's parser ignores the month's case.
ACCESS_LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# Why a line was set aside, in the order the checks apply.
NO_MATCH = "no_match"
BAD_TIMESTAMP = "bad_timestamp"
BAD_NUMBER = "bad_number"
REJECT_REASONS = (NO_MATCH, BAD_TIMESTAMP, BAD_NUMBER)

EVENT_FIELDS = ("ip", "ts", "tz_offset", "request", "status", "bytes", "user_agent")


# Literal pieces every match contains; a line lacking one cannot match, so
# the regular expression is skipped for it.
_REQUIRED_PIECES = (" - - [", ' "-" "')


def first_match(line: Column) -> Column:
    """The first match of the pattern in ``line``; '' when there is none."""
    possible = F.lit(True)
    for piece in _REQUIRED_PIECES:
        possible = possible & line.contains(piece)
    return F.when(possible, F.regexp_extract(line, ACCESS_LOG_PATTERN, 0)).otherwise(
        F.when(line.isNotNull(), F.lit(""))
    )


# Groups of one match joined by line feeds. A line feed can never occur
# inside a group: groups 1, 4 and 5 are digits and dots, and Java's "."
# (groups 2, 3 and 6) does not match line terminators.
_JOINED_GROUPS = "\n".join(f"${i}" for i in range(1, 7))


def _groups(matched: Column) -> Column:
    return F.split(F.regexp_replace(matched, ACCESS_LOG_PATTERN, _JOINED_GROUPS), "\n")


def _typed(groups: Column) -> dict[str, Column]:
    return {
        "ts": F.try_to_timestamp(F.get(groups, 1), F.lit(ACCESS_LOG_TIME_FORMAT)),
        "status": F.get(groups, 3).try_cast("int"),
        "size": F.get(groups, 4).try_cast("bigint"),
    }


def _fields(
    matched: Column, groups: Column | None = None, typed: dict[str, Column] | None = None
) -> tuple[dict[str, Column], Column]:
    if groups is None:
        groups = _groups(matched)
    if typed is None:
        typed = _typed(groups)
    time_text = F.get(groups, 1)
    ts, status, size = typed["ts"], typed["status"], typed["size"]
    fields = {
        "ip": F.get(groups, 0),
        "ts": ts,
        "tz_offset": F.substring_index(time_text, " ", -1),
        "request": F.get(groups, 2),
        "status": status,
        "bytes": size,
        "user_agent": F.get(groups, 5),
    }
    reason = (
        F.when(F.coalesce(matched == "", F.lit(True)), F.lit(NO_MATCH))
        .when(ts.isNull(), F.lit(BAD_TIMESTAMP))
        .when(status.isNull() | size.isNull(), F.lit(BAD_NUMBER))
    )
    return fields, reason


def parse_columns(line: Column) -> tuple[dict[str, Column], Column]:
    """Return the event field expressions for ``line`` and its reject reason.

    The regular expression runs twice per line: once over the whole line
    to find the first match, and once over that (short) match to lay out
    its six groups, which are then split apart. Running the pattern on its
    own match from position 0 follows the same backtracking path, so the
    groups are those of the first match in the line.
    """
    return _fields(first_match(line))


def with_parse_result(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the event fields and a ``reason`` column (null for valid lines).

    The match, its groups and the typed time and numbers are computed in
    projections of their own and the fields are produced by a generator
    over them, so each piece is evaluated once per line and a
    later filter on ``reason`` is evaluated on the parsed row instead of
    being pushed down (and re-parsing) below the generator.
    """
    staged = df.select("*", first_match(F.col(line_col)).alias("_matched"))
    staged = staged.select("*", _groups(F.col("_matched")).alias("_groups"))
    staged = staged.select("*", *[e.alias(f"_{n}") for n, e in _typed(F.col("_groups")).items()])
    typed = {n: F.col(f"_{n}") for n in ("ts", "status", "size")}
    fields, reason = _fields(F.col("_matched"), F.col("_groups"), typed)
    parsed = F.struct(*[expr.alias(name) for name, expr in fields.items()], reason.alias("reason"))
    return staged.select(*df.columns, F.inline(F.array(parsed)))


def parse_access_log(
    df: DataFrame,
    line_col: str = "line",
    keep: Sequence[str] | None = None,
    on_error: str = "set_aside",
) -> DataFrame:
    """Typed events for every valid line of ``df``.

    ``keep`` names input columns to carry along (default: every column but
    the line). Repeated input rows each give an event. With
    ``on_error="fail"`` the job stops at the first bad line instead of
    setting it aside.
    """
    if keep is None:
        keep = [c for c in df.columns if c != line_col]
    parsed = with_parse_result(df.select(*keep, line_col), line_col)
    if on_error == "fail":
        parsed = parsed.filter(
            F.when(
                F.col("reason").isNotNull(),
                F.raise_error(F.concat(F.lit("unparseable log line: "), F.col("reason"))),
            ).otherwise(F.lit(True))
        )
    elif on_error != "set_aside":
        raise ValueError(f"on_error must be 'set_aside' or 'fail', not {on_error!r}")
    else:
        parsed = parsed.filter(F.col("reason").isNull())
    return parsed.select(*keep, *EVENT_FIELDS)


def rejected_lines(
    df: DataFrame, line_col: str = "line", keep: Sequence[str] | None = None
) -> DataFrame:
    """Every line of ``df`` that is not a valid event, with its ``reason``."""
    if keep is None:
        keep = [c for c in df.columns if c != line_col]
    return (
        with_parse_result(df.select(*keep, line_col), line_col)
        .filter(F.col("reason").isNotNull())
        .select(*keep, line_col, "reason")
    )
