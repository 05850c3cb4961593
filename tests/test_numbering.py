from floodsense.sources.numbering import number_lines


def test_numbering_across_blocks_matches_a_sort(spark):
    # made-up lines over three files, with a repeated row and offsets spanning many small blocks
    data = []
    for f, n in (("a", 57), ("b", 3), ("c", 120)):
        for i in range(n):
            data.append((f, i * 37 + (i % 5), f"{f}-{i}"))
    data.append(("a", 37 + 1, "a-1"))
    df = spark.createDataFrame(data, "file_path STRING, byte_offset BIGINT, line STRING")
    got = {(r.file_path, r.byte_offset): r.line_no for r in number_lines(df, block_bytes=100).collect()}
    expected = {}
    for f in ("a", "b", "c"):
        offsets = sorted({o for (ff, o, _) in data if ff == f})
        for i, o in enumerate(offsets):
            expected[(f, o)] = i
    assert got == expected


def test_raw_text_lines_numbered_across_splits(spark, scratch):
    import os

    from floodsense.sources.logfiles import read_log_files
    from floodsense.sources.numbering import number_file_lines

    local = scratch[len("file:"):] if scratch.startswith("file:") else scratch
    os.makedirs(local, exist_ok=True)
    # made-up files: varied line lengths, blank lines and carriage returns
    files = {
        "a.log": [f"line {i} " + "x" * (i % 17) for i in range(300)],
        "b.log": ["", "only\r", ""] + [f"b{i}" for i in range(40)],
    }
    for name, rows in files.items():
        with open(os.path.join(local, name), "w", newline="") as f:
            f.write("\n".join(rows) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        lines = read_log_files(spark, [f"{scratch}/a.log", f"{scratch}/b.log"])
        assert lines.select("file_path", "split_start").distinct().count() > 5
        got = {(os.path.basename(r.file_path), r.line_no): r.line for r in number_file_lines(lines).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = {(name, i): text for name, rows in files.items() for i, text in enumerate(rows)}
    assert got == expected


def test_publish_text_files_keys_by_line_number(spark, scratch):
    import os

    from floodsense.plans.detection_job import publish_text_files

    local = scratch[len("file:"):] if scratch.startswith("file:") else scratch
    os.makedirs(local, exist_ok=True)
    with open(os.path.join(local, "small.log"), "w") as f:
        f.write("foo\nbar\nbaz")
    records = publish_text_files(spark, f"{scratch}/small.log", topic="test", folder=f"{scratch}/topic").collect()
    assert sorted((bytes(r.key).hex(), bytes(r.value).decode()) for r in records) == [
        ("00000000", "foo"), ("00000001", "bar"), ("00000002", "baz")]
