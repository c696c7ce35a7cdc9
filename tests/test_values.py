"""Strict value formats and normalizations on odd inputs."""

import datetime as dt

from pyspark.sql import functions as F

from lakeward.functions import values as V


def column(spark, items, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(items)], "i int, v string")
    return [r.o for r in df.select("i", fn(F.col("v")).alias("o")).orderBy("i").collect()]


def test_strict_numbers(spark):
    items = ["0", "7", "-7", "007", "-0", "+5", " 42", "9223372036854775807", "9223372036854775808", "1.5", None]
    assert column(spark, items, V.is_strict_bigint) == [True, True, True, False, True, False, False, True, False, False, False]
    doubles = ["1", "0.5", "1.0E7", "-2.5e-3", ".5", "5.", "+1", "NaN", "1e", "abc"]
    assert column(spark, doubles, V.is_strict_double) == [True, True, True, True, True, True, False, False, False, False]


def test_strict_dates_and_booleans(spark):
    dates = ["2024-01-02", "2024-02-29", "2023-02-29", "2024-1-2", "01/04/2024", " 2024-01-02", None]
    assert column(spark, dates, V.strict_date) == [dt.date(2024, 1, 2), dt.date(2024, 2, 29), None, None, None, None, None]
    flags = ["True", "false", "TRUE", "yes", "1", " true", None]
    assert column(spark, flags, V.strict_boolean) == [True, False, True, None, None, None, None]


def test_customer_keys(spark):
    ids = ["0042", " 42 ", "+7", "N/A", "", "25.5", "99999999999999999999", None]
    assert column(spark, ids, V.digits_id) == [42, 42, 7, None, None, None, None, None]


def test_country_email_phone(spark):
    countries = ["USA", " usa ", "United States", "united states", "Deutschland", "", None, "japan"]
    assert column(spark, countries, V.standard_country) == ["USA", "USA", "USA", "USA", None, None, None, "Japan"]
    emails = ["A.B@Example.COM ", "a@b@c.org", "no-at", "x@", None]
    assert column(spark, emails, V.email_domain) == ["example.com", "c.org", None, None, None]
    assert column(spark, emails, V.email_key) == ["a.b@example.com", None, None, "x@", None]
    phones = ["(702) 555-0114", "745.555.0162 x3399", "+1-489-555-0126", "555-0101", "04085550128", None]
    assert column(spark, phones, V.phone_key) == ["7025550114", "7455550162", "4895550126", None, "4085550128", None]


def test_time_helpers_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = spark.range(1).select(
            F.unix_micros(V.utc_timestamp("2026-02-01 00:30:00")).alias("m"),
            V.utc_date(V.utc_timestamp("2026-02-01 00:30:00")).alias("d"),
            V.next_run_date(V.utc_timestamp("2026-02-01 01:00:00"), 1).alias("on_time"),
            V.next_run_date(V.utc_timestamp("2026-02-01 01:00:01"), 1).alias("after"),
        ).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.m == 1769905800000000
    assert row.d == dt.date(2026, 2, 1)
    assert row.on_time == dt.date(2026, 2, 1) and row.after == dt.date(2026, 2, 2)


def test_typed_cast_rejects_with_failing_columns(spark):
    from lakeward.plans.delivery import typed_customers
    from lakeward.zones import CUSTOMER_COLUMNS

    # Made-up curated rows: clean, padded, and each kind of failing value.
    rows = [
        ("0042", "Ann", "Lee", " A@X.COM ", "1", " UK ", "2024-02-29", "TRUE"),
        (None, "Bo", "Ng", None, None, None, None, None),
        ("4x", "Cy", "Oh", "c@x", "2", "USA", "2023-02-29", "maybe"),
        ("7", "Di", "Po", "d@x", "3", "USA", "01/04/2024", "False"),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in CUSTOMER_COLUMNS))
    good, rejects = typed_customers(df)
    assert sorted((tuple(r) for r in good.collect()), key=str) == sorted(
        [
            (42, "Ann", "Lee", "a@x.com", "1", "UK", dt.date(2024, 2, 29), True),
            (None, "Bo", "Ng", None, None, None, None, None),
        ],
        key=str,
    )
    assert {r.customerid: r.failed_columns for r in rejects.collect()} == {
        "4x": "customerid,datejoined,isactive",
        "7": "datejoined",
    }
