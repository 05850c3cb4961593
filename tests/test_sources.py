from floodsense.sources.tables import INPUT_PARTITIONS, spread


def test_inputs_are_spread_only_on_request(spark):
    lines = spark.range(1000).coalesce(1)
    assert spread(lines) is lines
    spark.conf.set(INPUT_PARTITIONS, "3")
    try:
        wide = spread(lines)
    finally:
        spark.conf.unset(INPUT_PARTITIONS)
    assert wide.rdd.getNumPartitions() == 3
    assert sorted(r.id for r in wide.collect()) == list(range(1000))
