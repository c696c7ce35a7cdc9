"""What every curate request reads and writes, without running the requests one by one.

Each object version is current for a span of time: from its landing until the
next version of its key lands. The spans turn into changes (+1 at the start, -1
at the end), and the state at a request's time is the sum of all changes until
then. A distinct record counts from the time its first copy appears until its
last copy is gone, so the work grows with the versions, not with requests times
versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.operators.joins import checked_broadcast
from lakeward.operators.ordered import lag_within, running_sums
from lakeward.plans.jobs import CURATE
from lakeward.session import read_table, shared_dir
from lakeward.sources import landed

COUNTS = ("objects", "rejected", "bad_records", "records", "written")


def version_spans(objects: DataFrame) -> DataFrame:
    """(object_id, since, until): when each version was current; ``until`` is null for the last."""
    meta = objects.select("bucket", "object_key", "landed_at", "object_id")
    history = lag_within(meta, ["bucket", "object_key"], ["landed_at", "object_id"], ["object_id"])
    ends = history.where("prev_object_id is not null").select(
        F.col("prev_object_id").alias("object_id"), F.col("landed_at").alias("until")
    )
    return meta.select("object_id", F.col("landed_at").alias("since")).join(ends, "object_id", "left")


def audit_requests(requests: DataFrame, objects: DataFrame) -> DataFrame:
    """Counts of the tree of ``objects`` as of each request's ``requested_at``."""
    shared_dir(requests.sparkSession)
    # Three numbers per version; the file bodies stay where they are read.
    spans, _ = checked_broadcast(version_spans(objects))
    parsed = landed.parse(objects.join(spans, "object_id"))
    rows = landed.records_outer(parsed, ["since", "until"]).select("*", *landed.by_name())
    good = F.col("record_no").isNotNull() & ~F.col("bad")
    rows = rows.select(
        F.inline(
            F.array(
                F.struct(F.col("since").alias("at"), F.lit(1).alias("sign")),
                F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign")),
            )
        ),
        (F.coalesce("record_no", F.lit(1)) == 1).cast("int").alias("objects"),
        F.col("reject").isNotNull().cast("int").alias("rejected"),
        F.col("bad").cast("int").alias("bad_records"),
        good.cast("int").alias("records"),
        F.when(good, landed.record_key()).alias("record"),
    )
    # A record that stays when its file is rewritten leaves no change at that time.
    changes = rows.where("at is not null").groupBy("record", "at").agg(
        *[F.sum(F.col("sign") * F.col(c)).alias(c) for c in COUNTS[:-1]]
    ).checkpoint()
    copies = changes.where("record is not null and records <> 0").select("record", "at", "records")
    copies = running_sums(copies, ["record"], ["at"], ["records"])
    appeared = (F.col("sum_records") > 0).cast("int") - (F.col("sum_records") > F.col("records")).cast("int")
    zero = F.lit(0).cast("long")
    steps = changes.select("at", *COUNTS[:-1], zero.alias("written")).unionByName(
        copies.select("at", *[zero.alias(c) for c in COUNTS[:-1]], appeared.cast("long").alias("written"))
    )
    asked = requests.select(F.col("requested_at").alias("at"), *[zero.alias(c) for c in COUNTS])
    timeline = steps.unionByName(asked).groupBy("at").agg(*[F.sum(c).alias(c) for c in COUNTS]).checkpoint()
    state = running_sums(timeline, [], ["at"], COUNTS)
    return requests.join(state, F.col("requested_at") == F.col("at")).select(
        "request_id", *[F.col(f"sum_{c}").alias(c) for c in COUNTS]
    )


def curate_request_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per curate request: files, rejects, bad records, records and distinct rows of its run."""
    requests = read_table(spark, tables_dir, "job_requests").where(F.col("job_name") == CURATE)
    return audit_requests(requests.select("request_id", "requested_at"), landed.raw_zone(landed.load(spark, tables_dir)))
