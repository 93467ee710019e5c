"""What repeated checks of pages tell: how often pages change, and how long openings stay open."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.operators.asof import with_previous
from termtally.operators.ranking import with_global_position
from termtally.workspace import bounded_broadcast, materialize

# Days of an average page that count beside a page's own checks.
PRIOR_DAYS = 14.0


def observed_changes(checks: DataFrame) -> DataFrame:
    """Every check but the first of its URL: the status before, the days since, and whether anything changed."""
    ordered = with_previous(checks, "url", ["checked_at", "check_id"], ["checked_at", "http_status", "body_hash"])
    same = F.col("http_status").eqNullSafe(F.col("previous.http_status")) & F.col("body_hash").eqNullSafe(F.col("previous.body_hash"))
    days = (F.unix_micros("checked_at") - F.unix_micros("previous.checked_at")) / 86_400_000_000
    return ordered.where("previous is not null").select(
        "url", F.col("previous.http_status").alias("status"), days.alias("days"), (~same).cast("int").alias("changed")
    )


def worth_fetching(checks: DataFrame, prior_days: float = PRIOR_DAYS) -> DataFrame:
    """(url, rate): the changes a day to expect of each URL from its last status on.

    The rate of pages in general after that status counts like ``prior_days`` of checks; the
    URL's own changes after the same status are added.  So a page taken down stays at the end,
    one that failed last time comes early, and pages with few checks lie between.
    """
    changes = materialize(observed_changes(checks))
    last = checks.groupBy("url").agg(F.max_by("http_status", F.struct("checked_at", "check_id")).alias("status"))
    own = changes.groupBy("url", "status").agg(F.sum("changed").alias("changed"), F.sum("days").alias("days"))
    general = own.groupBy("status").agg((F.sum("changed") / F.greatest(F.sum("days"), F.lit(1.0))).alias("general"))
    overall = own.agg((F.sum("changed") / F.greatest(F.sum("days"), F.lit(1.0))).alias("general")).first()[0] or 0.0
    joined = last.join(own, ["url", "status"], "left").join(bounded_broadcast(general), "status", "left")
    prior = F.coalesce("general", F.lit(overall)) * prior_days
    rate = (F.coalesce("changed", F.lit(0)) + prior) / (F.coalesce("days", F.lit(0.0)) + prior_days)
    return joined.select("url", F.round(rate, 9).alias("rate"))


def refetch_plan(checks: DataFrame, share: float) -> DataFrame:
    """(url, position): the given share of all URLs, rounded up, that most likely changed; the best first."""
    rates = materialize(worth_fetching(checks))
    budget = F.ceil(F.lit(rates.count()) * F.lit(str(share)).cast("decimal(20,10)"))
    placed = with_global_position(rates, [F.col("rate").desc(), F.col("url")])
    return placed.where(F.col("position") <= budget).select("url", F.col("position").cast("int").alias("position"))


def open_times(checks: DataFrame) -> DataFrame:
    """(url, days, closed): full days from a URL's first success to its first later 404, else to its last success."""
    found = materialize(
        checks.where("http_status = 200").groupBy("url").agg(F.min("checked_at").alias("opened"), F.max("checked_at").alias("seen"))
    )
    gone = checks.where("http_status = 404").select("url", "checked_at").join(found, "url").where("checked_at > opened")
    closed = gone.groupBy("url").agg(F.min("checked_at").alias("closed"))
    days = lambda end: F.floor((F.unix_micros(end) - F.unix_micros("opened")) / 86_400_000_000).cast("int")
    return found.join(closed, "url", "left").select(
        "url", days(F.coalesce("closed", "seen")).alias("days"), F.col("closed").isNotNull().alias("closed")
    )


def survival(items: DataFrame, by: str, horizon: int) -> DataFrame:
    """(by, n_postings, n_closed, open_<horizon>, median_days) from rows with days and closed.

    The share still open after each day is the product of the shares that each earlier day with
    closings left open, of those that were still watched (Kaplan-Meier).  The median is the first
    day with half or less open, null if it never comes to that.
    """
    per_day = items.groupBy(by, "days").agg(F.count(F.lit(1)).alias("n"), F.count_if("closed").alias("gone"))
    curve = per_day.groupBy(by).agg(
        F.sum("n").alias("n_postings"), F.sum("gone").alias("n_closed"), F.array_sort(F.collect_list(F.struct("days", "n", "gone"))).alias("curve")
    )
    start = F.struct(F.col("n_postings").alias("left"), F.lit(1.0).alias("open"), F.lit(1.0).alias("at"), F.lit(None).cast("int").alias("median"))

    def step(s, day):
        still = s["open"] * (1 - day["gone"] / s["left"])
        return F.struct(
            (s["left"] - day["n"]).alias("left"), still.alias("open"), F.when(day["days"] <= horizon, still).otherwise(s["at"]).alias("at"),
            F.coalesce(s["median"], F.when(still <= 0.5 + 1e-9, day["days"])).alias("median"),
        )

    done = curve.withColumn("end", F.aggregate("curve", start, step))
    return done.select(by, "n_postings", "n_closed", F.col("end.at").alias(f"open_{horizon}"), F.col("end.median").alias("median_days"))
