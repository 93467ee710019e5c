"""Plans made from repeated page checks, on made-up checks and on the stored ones."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import bag
from termtally.operators import asof, page_changes
from termtally.plans import partners
from termtally.sources import tables

DAY = dt.datetime(2026, 1, 1)
CHECKS = "check_id long, url string, checked_at timestamp, http_status int, body_hash long"


def test_time_to_close_equals_its_sql(spark, sf001, duck):
    assert bag(partners.time_to_close(spark, sf001).collect()) == bag(duck.execute(partners.TIME_TO_CLOSE_SQL).fetchall())


def test_previous_rows_across_partitions(spark):
    rows = [(i, "hot" if i % 5 else f"k{i % 3}", i // 2) for i in range(300)]
    got = asof.with_previous(spark.createDataFrame(rows, "i int, k string, at int").repartition(6), "k", ["at", "i"], ["i"])
    want = Window.partitionBy("k").orderBy("at", "i")
    plain = spark.createDataFrame(rows, "i int, k string, at int").withColumn("b", F.lag("i").over(want))
    assert bag(got.select("i", "k", "at", "previous.i").collect()) == bag(plain.collect())


def test_refetch_plan_prefers_pages_that_change(spark):
    rng, rows = random.Random(1), []
    for page in range(200):
        for check in range(8):
            often = page % 10 == 0
            body = rng.random() if often else page
            status = 404 if page % 10 == 1 and check > 3 else 200
            rows.append((len(rows), f"u{page:03}", DAY + dt.timedelta(days=3 * check), status, int(body * 1e6) if status == 200 else None))
    rows.append((len(rows), "once", DAY, 200, 1))
    checks = spark.createDataFrame(rows, CHECKS).repartition(5)
    plan = page_changes.refetch_plan(checks, 0.05).collect()
    assert sorted(r.position for r in plan) == list(range(1, 12))  # a twentieth of 201, rounded up
    assert all(r.url.endswith("0") for r in plan)
    last = page_changes.worth_fetching(checks).orderBy("rate").limit(20).collect()
    assert all(r.url.endswith("1") for r in last)
    assert page_changes.refetch_plan(checks.limit(0), 0.05).count() == 0


def test_refetch_plan_beats_checking_any_live_page(spark, data_root):
    """The last check of every page is held out; the plan is made from those before."""
    latest = Window.partitionBy("url").orderBy(F.desc("checked_at"), F.desc("check_id"))
    checks = tables.page_checks(spark, f"{data_root}/sf0.1").withColumn("n", F.row_number().over(latest))
    twice = checks.where("n = 2").select("url", F.struct("http_status", "body_hash").alias("old"))
    held_out = checks.where("n = 1").join(twice, "url").select(
        "url", "old", (~F.struct("http_status", "body_hash").eqNullSafe(F.col("old"))).cast("int").alias("changed")
    )
    known = checks.where("n > 1").drop("n")
    share = lambda rows: rows.agg(F.avg("changed")).first()[0]
    planned = share(page_changes.refetch_plan(known, 0.05).join(held_out, "url"))
    assert planned > 1.5 * share(held_out.where("old.http_status = 200"))
