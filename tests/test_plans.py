"""Physical plans: pruned scans, one shuffle per count, no Python in the parse."""

from floodsense import detect_windowed, parse_access_log
from floodsense.sources.numbering import number_lines
from floodsense.plans import duckdb_statements as sql
from floodsense.sources import tables
from tests.helpers import duck_rows, rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_windowed_detection_reads_one_column_and_shuffles_once(spark, tables_dir):
    lines = spark.read.parquet(tables.table_path(tables_dir, "log_lines"))
    plan = _plan(detect_windowed(parse_access_log(lines.select("line"))))
    assert "ReadSchema: struct<line:string>" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_filter_on_the_parse_stays_above_the_generator(spark, tables_dir):
    lines = spark.read.parquet(tables.table_path(tables_dir, "log_lines")).select("line")
    plan = _plan(parse_access_log(lines))
    generate_at = plan.index("Generate")
    assert plan.index("Filter") < generate_at
    assert plan.count("regexp_extract(") == 1


def test_numbering_in_small_blocks_matches_the_statement(spark, tables_dir, duck):
    lines = tables.log_lines(spark, tables_dir, ["file_path", "byte_offset", "line"])
    numbered = number_lines(lines, block_bytes=4096).select("file_path", "byte_offset", "line_no", "line")
    assert rows(numbered) == duck_rows(duck, sql.LINE_NUMBERS_SQL)


def test_command_line_lists_and_runs_jobs(spark, tables_dir, scratch, capsys):
    from floodsense.__main__ import available_jobs, main

    assert {"detect_windowed", "parse_access_log", "configured_detector_runs"} <= set(available_jobs())
    main(["--list"])
    assert "detect_lifetime" in capsys.readouterr().out
    main(["detect_lifetime", tables_dir, f"{scratch}/result"])
    assert rows(spark.read.parquet(f"{scratch}/result")) == duck_rows(duck_statement_conn(tables_dir), sql.LIFETIME_SUSPECTS_SQL)


def duck_statement_conn(tables_dir):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW log_lines AS SELECT * FROM '{tables_dir}/log_lines.parquet'")
    return con


def test_load_writes_quarantine_and_rerun_replaces(spark, tables_dir, duck, scratch):
    from floodsense.plans.detection_job import load_access_events

    lines = tables.log_lines(spark, tables_dir, ["file_path", "byte_offset", "line"])
    for _ in range(2):
        events, quarantine = load_access_events(lines, f"{scratch}/events")
    assert rows(quarantine.select("file_path", "byte_offset", "line", "reason")) == duck_rows(duck, sql.REJECTED_LINES_SQL)
    assert rows(events) == duck_rows(duck, sql.LOADED_EVENTS_SQL)
