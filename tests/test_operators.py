"""Skew-safe ordered operators, as-of join and components against brute force."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeward.operators import ordered, quality
from lakeward.operators.components import components, linked_components, star_edges
from lakeward.operators.ordered import lag_within, last_non_null_within


def hot_rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # A third of all rows share one key.
        key = "hot" if i % 3 == 0 else f"k{rnd.randrange(40)}"
        val = None if rnd.random() < 0.3 else rnd.randrange(5)
        rows.append((key, rnd.randrange(1000), i, val))
    return rows


def test_lag_within_matches_window(spark):
    df = spark.createDataFrame(hot_rows(), "k string, t int, id int, v int")
    got = lag_within(df, ["k"], ["t", "id"], ["v", "id"], num_slices=5)
    w = Window.partitionBy("k").orderBy("t", "id")
    exp = df.select("*", F.lag("v").over(w).alias("prev_v"), F.lag("id").over(w).alias("prev_id"), F.row_number().over(w).alias("seq"))
    cols = ["k", "t", "id", "v", "prev_v", "prev_id", "seq"]
    assert sorted(got.select(cols).collect()) == sorted(exp.select(cols).collect())


def test_last_non_null_within_matches_window(spark):
    df = spark.createDataFrame(hot_rows(), "k string, t int, id int, v int")
    got = last_non_null_within(df, ["k"], ["t", "id"], "v", num_slices=6)
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, -1)
    exp = df.withColumn("prev_nn_v", F.last("v", ignorenulls=True).over(w))
    assert sorted(got.collect()) == sorted(exp.collect())


def test_components_match_union_find(spark):
    rnd = random.Random(11)
    members = [(n, f"g{rnd.randrange(60)}") for n in range(150)] + [(n, f"h{rnd.randrange(90)}") for n in range(150)]
    df = spark.createDataFrame(members, "node long, group string")
    edges = star_edges(df)
    nodes = df.select("node").distinct()
    got = {r.node: r.label for r in components(nodes, edges).collect()}
    parent = {n: n for n, _ in members}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_group = {}
    for n, g in members:
        by_group.setdefault(g, []).append(n)
    for ns in by_group.values():
        for a in ns[1:]:
            ra, rb = find(a), find(ns[0])
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in parent:
        comp.setdefault(find(n), []).append(n)
    for ns in comp.values():
        assert {got[n] for n in ns} == {min(ns)}


def test_components_on_a_long_chain(spark):
    # Made-up memberships forming one path of 300 nodes: node i shares group i with node i + 1.
    members = [(i, f"g{i}") for i in range(300)] + [(i + 1, f"g{i}") for i in range(299)]
    df = spark.createDataFrame(members, "node long, group string")
    labels = {r.label for r in components(df.select("node").distinct(), star_edges(df)).collect()}
    assert labels == {0}


def test_slices_are_ranges_whatever_their_number(spark):
    rows = [(None if k % 50 == 0 else f"k{k % 7}", k) for k in range(3000)]
    df = spark.createDataFrame(rows, "key string, n int")
    plans = set()
    for slices in (2, 7, 64, 1000):
        sliced = ordered.with_slices(df, ["key", "n"], slices)
        plans.add(len(sliced._jdf.queryExecution().optimizedPlan().toString()) // 1000)
        got = [r._slice for r in sorted(sliced.collect(), key=lambda r: (r.key is not None, r.key or "", r.n))]
        assert got == sorted(got) and set(got) == set(range(slices))
        assert max(got.count(s) for s in set(got)) <= 3 * len(rows) / slices + 3
    assert len(plans) == 1
    assert ordered.with_slices(df.limit(0), ["key", "n"], 7).isEmpty()


def test_rounds_of_contraction_leave_short_plans(spark):
    # What Spark infers about a round must not add up over the rounds.
    links = spark.range(60).selectExpr("id src", "id + 1 dst")
    labels = linked_components(links)
    assert labels.groupBy("label").count().collect() == [(0, 61)]
    assert len(labels._jdf.queryExecution().optimizedPlan().constraints().mkString(" ")) < 1000


def test_only_keys_at_a_boundary_are_carried_between_slices(spark):
    rows = spark.range(4000).selectExpr("id div 4 k", "id t")
    sliced = ordered.with_slices(rows, ["k", "t"], 8, ["k"])
    assert 0 < sliced.where("_cut").select("k").distinct().count() <= 7
    plan = lag_within(rows, ["k"], ["t"], ["t"], 8)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_exact_profiles_count_nulls_repeats_and_empty_texts(spark):
    rows = spark.createDataFrame([("b", None), ("b", None), ("", None), (None, None), ("B", None)], "x string, y string")
    got = {r.column_name: tuple(r)[1:] for r in quality.profile(rows).collect()}
    assert got == {"x": (5, 1, 3, "", "b"), "y": (5, 5, 0, None, None)}
    assert quality.profile(rows.limit(0)).isEmpty()


def test_exact_profiles_sort_only_distinct_values(spark):
    rows = spark.range(10).selectExpr("cast(id % 3 as string) x", "cast(id as string) y")
    plan = quality.profile(rows)._jdf.queryExecution().executedPlan().toString()
    # The last part of the plan is what runs before any shuffle.
    assert "Sort" not in plan.split("Exchange")[-1]
