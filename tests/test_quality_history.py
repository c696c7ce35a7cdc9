"""Stored observations merged run by run against profiles of all rows so far."""

import datetime
import random
import statistics

import pytest

from lakeward.plans import quality_history
from lakeward.session import new_work_path
from lakeward.zones import CUSTOMER_COLUMNS

SCHEMA = "run_date date, " + ", ".join(f"{c} string" for c in CUSTOMER_COLUMNS)


def test_merged_profiles_stay_close_to_exact_ones(spark):
    # Made-up rows of four runs, the third without any; values repeat across runs.
    rng = random.Random(3)
    days = [datetime.date(2026, 1, d) for d in (1, 2, 3, 4)]
    rows = [(days[k], str(rng.randrange(9000)), rng.choice([None, "é" * rng.randrange(1, 40)]), None, *"abcde") for k in (0, 1, 3) for _ in range(6000 if k else 3)]
    path = new_work_path(spark, "t-history")
    runs = spark.createDataFrame([(d,) for d in days], "run_date date")
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    quality_history.observe_runs(df.where("run_date < '2026-01-03'"), runs.where("run_date < '2026-01-03'"), path)
    quality_history.observe_runs(df.where("run_date > '2026-01-02'"), runs.where("run_date > '2026-01-02'"), path)
    before = quality_history.profile_history(spark, path).collect()
    quality_history.observe_runs(df.where("run_date = '2026-01-02'"), runs.where("run_date = '2026-01-02'"), path)
    assert sorted(map(str, quality_history.profile_history(spark, path).collect())) == sorted(map(str, before))
    assert len(before) == len(days) * len(CUSTOMER_COLUMNS)
    for r in before:
        k = CUSTOMER_COLUMNS.index(r.column_name) + 1
        so_far = [row[k] for row in rows if row[0] <= r.run_date]
        values = [v for v in so_far if v is not None]
        assert (r.row_count, r.null_count) == (len(so_far), len(so_far) - len(values))
        assert (r.min_value, r.max_value) == (min(values, default=None), max(values, default=None))
        assert r.distinct_estimate == pytest.approx(len(set(values)), rel=0.05)
        if not values:
            assert r.median_length is None
        else:
            assert sum(len(v) < r.median_length for v in values) <= 0.51 * len(values) >= sum(len(v) > r.median_length for v in values)
    assert statistics.fmean(r.row_count for r in before) > 3000
