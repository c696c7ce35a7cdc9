"""Real CSV files read as landed objects, and the customer generator."""

import os
from collections import Counter

import duckdb

from lakeward.plans.generate import GENERATE_CUSTOMERS_SQL, generate_customers, generate_customers_like
from lakeward.sources import landed
from lakeward.sources.files import landed_from_files


def test_files_parse_like_the_table(spark, sf001, tmp_path):
    objects = landed.load(spark, sf001)
    tree = landed.tree(landed.raw_zone(objects)).select("object_key", "body").collect()
    for r in tree:
        path = tmp_path / r.object_key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(bytes(r.body))
    from_files = landed_from_files(spark, str(tmp_path), bucket=landed.RAW_BUCKET)
    got = landed.tree_customer_records(from_files, keep=("object_key",))
    exp = landed.tree_customer_records(objects, keep=("object_key",))
    # Zero-byte files have no row in a binary-file listing; they hold no records either.
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in exp.collect())


def test_generator_matches_sql_and_ignores_partitioning(spark, sf001):
    got = generate_customers_like(spark, sf001)
    con = duckdb.connect()
    con.sql(f"CREATE VIEW customer AS SELECT * FROM read_parquet('{os.path.join(sf001, 'customer.parquet')}')")
    assert Counter(tuple(r) for r in got.collect()) == Counter(con.sql(GENERATE_CUSTOMERS_SQL).fetchall())
    a = generate_customers(spark, 500).repartition(7)
    b = generate_customers(spark, 500).coalesce(1)
    assert Counter(a.collect()) == Counter(b.collect())
