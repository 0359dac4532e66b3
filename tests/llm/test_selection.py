from lotgauge.llm.selection import bottom_k_per_group


def test_two_level_merge_returns_bottom_k_per_group(spark):
    df = spark.range(3000, numPartitions=70).selectExpr(
        "if(id < 2, NULL, id % 2) AS kind", "id * 7 % 100 size", "id"
    )
    input_rows, expected = df.collect(), set()
    for kind in (None, 0, 1):
        bottom_k = sorted(row[1:] for row in input_rows if row.kind == kind)[:40]
        expected |= {(kind, *row, rank) for rank, row in enumerate(bottom_k, 1)}
    assert set(bottom_k_per_group(df, ["kind"], 40).collect()) == expected
