"""Masked customers: what changes, what stays, and who can tell."""

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from lakeward.plans import masking
from lakeward.zones import CUSTOMER_COLUMNS


def test_masks_keep_equality_and_nothing_else(spark):
    # Made-up customers: a repeated row, values that differ only in case or spaces, one value in two columns.
    rows = [("1", "Ann", "Ann", "a@x", None, "USA", "d", "True")] * 2 + [("01", "ann", " Ann", "A@x", "", None, None, "x"), (None,) * 8]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in CUSTOMER_COLUMNS))
    got = [tuple(r) for r in masking.masked(df, "key").collect()]
    assert len(got) == 4 and got[0] == got[1] and got[3] == (None,) * 8
    assert [r[5:] for r in got] == [r[5:] for r in rows]
    for k in range(4):
        assert len({r[k] for r in got}) == len({r[k] for r in rows})
    assert got[0][0].isdigit() and got[0][3].endswith("@example.com") and got[0][1] != got[0][2]
    assert not {v for r in got for v in r[:5] if v} & {v for r in rows for v in r[:5]}
    assert {r[1] for r in masking.masked(df, "other").collect()} & {r[1] for r in got} == {None}
    with pytest.raises(ValueError):
        masking.masked(df, "")


@pytest.mark.parametrize("secret", ["k", "é" * 90])
def test_digest_is_the_standard_one(spark, secret):
    got = spark.range(1).select(masking.keyed_digest(secret, F.lit("text ü"))).first()[0]
    assert got == hmac.new(secret.encode(), "text ü".encode(), hashlib.sha256).hexdigest()
