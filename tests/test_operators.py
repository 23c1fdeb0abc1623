"""Operators against brute-force versions on small made-up data."""

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from orderscope.functions import round_ratio
from orderscope.operators.joins import join_lookup, with_presence
from orderscope.operators.ranking import positioned, tile_of, top_n_per_group
from orderscope.operators.selection import kth_smallest


def _values(seed, n):
    rng = random.Random(seed)
    # Made-up keys and amounts with many ties and some NULL amounts.
    return [
        (f"k{i:05d}", None if rng.random() < 0.05 else Decimal(rng.randint(-500, 5000)) / 4)
        for i in range(n)
    ]


def test_positions_and_running_sums_match_a_sort(spark):
    rows = _values(1, 2000)
    df = spark.createDataFrame(rows, "key string, amount decimal(18,4)")
    out = positioned(df, [F.desc_nulls_last("amount"), F.asc("key")], running=["amount"], num_partitions=7)
    got = {r["key"]: (r["position"], r["running_amount"], r["row_total"], r["total_amount"]) for r in out.collect()}
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    total = sum(a for _, a in rows if a is not None)
    running = None
    for i, (key, amount) in enumerate(expected, start=1):
        if amount is not None:
            running = amount if running is None else running + amount
        assert got[key] == (i, running, len(rows), total)


def test_tiles_match_ntile(spark):
    for n, tiles in [(1, 10), (7, 10), (10, 10), (23, 5), (101, 10)]:
        df = spark.range(1, n + 1).select(F.col("id").alias("position"), F.lit(n).alias("total"))
        got = [r[0] for r in df.select(tile_of(F.col("position"), F.col("total"), tiles)).orderBy("position").collect()]
        size, extra = divmod(n, tiles)
        expected = []
        for t in range(1, tiles + 1):
            expected += [t] * (size + (1 if t <= extra else 0))
        assert got == expected


def test_top_n_per_group_keeps_first_rows(spark):
    rows = [(g, i) for g in ("a", "b", None) for i in range(10)]
    df = spark.createDataFrame(rows, "g string, v int")
    out = top_n_per_group(df, ["g"], [F.desc("v")], 3, "rank").collect()
    assert sorted((r["g"] or "", r["v"], r["rank"]) for r in out) == sorted(
        (g or "", v, 10 - v) for g in ("a", "b", None) for v in (9, 8, 7)
    )


def test_kth_smallest_matches_sorting(spark):
    rows = _values(2, 3000)
    df = spark.createDataFrame(rows, "key string, amount decimal(18,4)")
    ordered = sorted(a for _, a in rows if a is not None)
    for k in (1, 2, len(ordered) // 2, (len(ordered) + 1) // 2, len(ordered)):
        assert kth_smallest(df, "amount", k) == ordered[k - 1]
    assert kth_smallest(df, "amount", len(ordered) + 1) is None


def test_kth_smallest_with_one_heavy_value(spark):
    rows = [(i, Decimal("7.5")) for i in range(500)] + [(1000 + i, Decimal(i)) for i in range(20)]
    df = spark.createDataFrame(rows, "key long, amount decimal(18,4)")
    ordered = sorted(a for _, a in rows)
    assert kth_smallest(df, "amount", 260) == ordered[259]


def test_round_ratio_is_exact_half_away_from_zero(spark):
    rng = random.Random(3)
    cases = [(Decimal("1.005"), 1), (Decimal("-1.005"), 1), (Decimal("2.5"), 2), (Decimal("-0.015"), 3), (Decimal(7), 0)]
    cases += [(Decimal(rng.randint(-10**9, 10**9)) / 10000, rng.randint(1, 10**6)) for _ in range(300)]
    df = spark.createDataFrame(cases, "num decimal(18,4), den long")
    got = [r[0] for r in df.select(round_ratio("num", "den", 100)).collect()]
    for (num, den), value in zip(cases, got):
        if den == 0:
            assert value is None
            continue
        exact = num * 100 / Decimal(den)
        sign = -1 if exact < 0 else 1
        expected = sign * abs(exact).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert value == expected, (num, den)


def _joined(spark, big, small, on, how, broadcast_bytes):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    try:
        return sorted(map(tuple, join_lookup(big, small, on, how).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_lookup_join_same_rows_broadcast_or_shuffled(spark):
    big = spark.createDataFrame([(i % 50, i) for i in range(1000)], "k long, v long")
    small = spark.createDataFrame([(k, k * 10) for k in range(0, 60, 3)], "k long, w long")
    for how in ("inner", "left", "left_anti", "left_semi"):
        assert _joined(spark, big, small, "k", how, "10m") == _joined(spark, big, small, "k", how, "-1")


def test_lookup_join_keeps_rows_with_null_keys(spark):
    # A third of the large side has a NULL key, which can never match.
    rows = [(None if i % 3 == 0 else i % 40, i) for i in range(900)]
    big = spark.createDataFrame(rows, "k long, v long")
    small = spark.createDataFrame([(k, k * 10) for k in range(0, 60, 4)] + [(None, -1)], "lk long, w long")
    on = F.col("k") == F.col("lk")
    for how in ("left", "left_anti", "inner", "left_semi"):
        assert _joined(spark, big, small, on, how, "10m") == _joined(spark, big, small, on, how, "-1"), how
    kept = join_lookup(big, small, on, "left")
    assert kept.columns == ["k", "v", "lk", "w"]
    assert kept.where("k IS NULL").count() == 300


def test_presence_of_ids_with_their_neighbours_missing(spark):
    ids = [None, -65, -64, -1, 0, 63, 64, 130, 130, 2**62]
    near = {n for i in ids if i is not None for n in (i - 1, i, i + 1)}
    table = spark.createDataFrame([(n,) for n in [None, *near]], "row_id long")
    marked = with_presence(table, spark.createDataFrame([(i,) for i in ids], "row_id long"), "row_id", "there")
    assert {row["row_id"]: row["there"] for row in marked.collect()} == {None: False} | {n: n in ids for n in near}
