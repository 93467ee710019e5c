"""Harvest jobs that write their results: the plain run and a resumable run.

The expensive part of a harvest is parsing the stored HTML.  The resumable run parses
the crawl's files in groups, and commits each group's narrow index to the progress
folder as its own Spark write; a restarted run reads the committed groups and parses
only the missing ones.  The mention output is written last, in one commit,
so a stop at any moment leaves either no output or the whole output.
"""

from __future__ import annotations

import hashlib
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from termtally.functions.urls import category_from_url
from termtally.operators import crawl, page_scan
from termtally.plans import crawling
from termtally.sources import csv_files, tables
from termtally.workspace import path_exists, scratch_path

PARTS = 16


def harvest_job(
    spark: SparkSession, state: crawling.CrawlState, mentions_csv: str, dead_links_path: str | None = None
) -> int:
    """Write the harvested mentions as CSV with a header; return the number of records written.

    Dead posting links (missing, failed or empty pages) are written to
    ``dead_links_path`` when it is given.
    """
    observed = Observation("harvest")
    mentions = state.mentions().observe(observed, F.count(F.lit(1)).alias("records"))
    csv_files.write_mentions(mentions, mentions_csv)
    if dead_links_path is not None:
        crawl.dead_posting_links(state.owner, state.latest_exact).write.mode("overwrite").parquet(dead_links_path)
    return int(observed.get["records"])


def harvest_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harvest the stored crawl into a CSV feed and return the feed as it reads back.

    Beside the feed, the run leaves the dead posting links and a report with the number of
    records written.
    """
    run = scratch_path(spark, "harvest-run")
    records = harvest_job(spark, crawling.crawl_state(spark, tables_dir), f"{run}/mentions", f"{run}/dead-links")
    spark.range(1).select(F.lit(records).alias("records")).write.parquet(f"{run}/report")
    # Tag texts are never null, but an empty text in a CSV file reads as null.
    feed = csv_files.read_mentions(spark, f"{run}/mentions")
    return feed.select(F.coalesce("skill", F.lit("")).alias("skill"), "job_category")


def harvest_report(state: crawling.CrawlState) -> DataFrame:
    """Per category: seeds, dead seeds, reached listings, postings, dead postings and mentions."""
    fetched = state.latest_exact.select(F.col("key").alias("url"))
    listings = state.reach.select("url").distinct().select(category_from_url("url").alias("job_category"))
    counted = {
        "n_seeds": state.seeds,
        "n_dead_seeds": state.seeds.join(fetched, "url", "left_anti"),
        "n_listings": listings,
        "n_postings": state.owner,
        "n_dead_postings": crawl.dead_posting_links(state.owner, state.latest_exact),
        "n_mentions": state.mentions(),
    }
    parts = [
        rows.groupBy("job_category").agg(F.count(F.lit(1)).alias("n")).withColumn("what", F.lit(what))
        for what, rows in counted.items()
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("job_category").agg(
        *[F.coalesce(F.sum(F.when(F.col("what") == what, F.col("n"))), F.lit(0)).alias(what) for what in counted]
    )


def harvest_report_job(spark: SparkSession, state: crawling.CrawlState, run_dir: str) -> DataFrame:
    """Harvest into ``run_dir`` and report on it; a later run replaces all files of this one.

    Leaves ``mentions`` (CSV with a header), ``dead-links`` (with reasons), ``total`` (the
    number of mention records written) and ``report``, which is returned.
    """
    records = harvest_job(spark, state, f"{run_dir}/mentions", f"{run_dir}/dead-links")
    spark.range(1).select(F.lit(records).alias("records")).write.mode("overwrite").parquet(f"{run_dir}/total")
    harvest_report(state).write.mode("overwrite").parquet(f"{run_dir}/report")
    return spark.read.parquet(f"{run_dir}/report")


def harvest_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a harvest of the stored crawl requested, reached, missed and wrote, per category."""
    return harvest_report_job(spark, crawling.crawl_state(spark, tables_dir), scratch_path(spark, "harvest-report"))


def resumable_harvest(
    state: crawling.CrawlState, progress_dir: str, output_dir: str, parts: int = PARTS, max_parts_per_run: int | None = None
) -> bool:
    """Harvest with saved progress; returns True once the output is complete.

    Call again with the same arguments after a stop (or when ``max_parts_per_run`` ended a
    run early) to continue.  A part is a group of the crawl's files, named for them, so each
    file is read and parsed once, and only changed groups are parsed again when files were
    added in between.  The output folder holds (skill, job_category) Parquet rows of exactly
    one harvest.
    """
    spark = state.pages.sparkSession
    file = F.col("_metadata.file_path")
    names = sorted(row[0] for row in state.pages.select(file).distinct().collect())
    paths, parsed_now = [], 0
    for group in (names[i::parts] for i in range(min(parts, len(names)))):
        path = f"{progress_dir.rstrip('/')}/index/{hashlib.sha256(chr(10).join(group).encode()).hexdigest()}"
        paths.append(path)
        if path_exists(spark, f"{path}/_SUCCESS"):
            continue
        if max_parts_per_run is not None and parsed_now >= max_parts_per_run:
            return False
        page_scan.index_pages(state.pages.where(file.isin(group))).write.mode("overwrite").parquet(path)
        parsed_now += 1
    index = spark.read.parquet(*paths) if paths else page_scan.index_pages(state.pages)
    crawl_index = replace(state, saved_index=index)
    crawl_index.mentions().write.mode("overwrite").parquet(output_dir)
    return True


def read_harvest(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(output_dir).select("skill", "job_category")


def harvest_in_runs(state: crawling.CrawlState, parts_per_run: int = 4) -> DataFrame:
    """Harvest in runs of at most ``parts_per_run`` parsed parts, each going on from saved progress."""
    spark = state.pages.sparkSession
    progress, output = scratch_path(spark, "harvest-progress"), scratch_path(spark, "harvest-output")
    while not resumable_harvest(state, progress, output, max_parts_per_run=parts_per_run):
        pass
    return read_harvest(spark, output)
