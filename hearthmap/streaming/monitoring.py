"""Streaming jobs that monitor directory requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    isnotnull,
    sequence,
    unix_micros,
    window,
)

from hearthmap.functions.periods import MINUTE
from hearthmap.operators.directory import (
    build_ingest_searches,
    filter_ingest_pages,
    request_mode,
)
from hearthmap.operators.joins import lookup
from hearthmap.scratch import materialize
from hearthmap.sources.inputs import Inputs
from hearthmap.sources.responses import business_answers
from hearthmap.sources.tables import WriteLabel, Outputs
from hearthmap.streaming.history import AppendLog, TimeSpan
from hearthmap.streaming.runner import CATCH_UP_TRIGGER, Pace, run_stream
from hearthmap.streaming.upserts import UpsertTable, materialize_aggregate

TOO_MANY_REQUESTS = 429

RUN_KEY = ("market", "started_at")
RUNS_SCHEMA = "market string, started_at timestamp, ended_at timestamp, requests bigint, searches_ok bigint, complete boolean"


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain ``fetch_health``: total, failed, throttled and empty-response request counts per hour and mode."""
    pages_df = Inputs(spark, data_dir).stream("business_pages", pace.files_per_batch)
    requests_df = business_answers(pages_df, "rating").select(
        "request_id",
        "fetched_at",
        request_mode().alias("mode"),
        isnotnull("problem").alias("failed"),
        (col("status") == TOO_MANY_REQUESTS).alias("throttled"),
        expr("problem IS NULL AND coalesce(array_size(entries), 0) = 0").alias(
            "empty_answers"
        ),
    )
    issue_counts = (
        count_if(name).alias(name) for name in ("failed", "throttled", "empty_answers")
    )
    hourly_df = (
        requests_df.dropDuplicates(["request_id", "fetched_at"])
        .groupBy(window("fetched_at", "1 hour"), "mode")
        .agg(count("*").alias("requests"), *issue_counts)
        .selectExpr("window.start AS hour_start", "* EXCEPT (window)")
    )
    return materialize_aggregate(
        hourly_df,
        Outputs(spark, output_dir),
        "fetch_health",
        ["hour_start", "mode"],
        pace,
    )


def stream_ingest_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
    gap_minutes: int = 10,
) -> DataFrame:
    """Maintain ``ingest_runs``: each market's ingest requests sessionized into runs, and whether all searches succeeded.

    A gap longer than ``gap_minutes`` ends a run. A late request can merge two runs, so each micro-batch
    recomputes the affected runs from ``ingest_requests``, a request log that omits the response bodies.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    zip_areas_df = inputs["zip_areas"]
    category_groups_df = inputs["category_groups"]
    gap_micros = gap_minutes * MINUTE
    runs_table = UpsertTable(
        outputs.table("ingest_runs"), RUN_KEY, RUNS_SCHEMA, found_by=["market"]
    )
    expected_counts_df = (
        build_ingest_searches(zip_areas_df, category_groups_df)
        .groupBy("market")
        .agg(count("*").alias("searches"))
    )
    pages_df = filter_ingest_pages(
        inputs.stream("business_pages", pace.files_per_batch),
        zip_areas_df,
        category_groups_df,
    )
    requests_df = business_answers(pages_df, "rating").selectExpr(
        "market",
        "fetched_at",
        "request_id",
        "zip",
        "categories",
        "if(problem IS NULL, size(searched), 0) AS answered",
    )
    request_log = AppendLog(
        outputs.table("ingest_requests"), requests_df.schema, unix_micros("fetched_at")
    )

    def process_batch(batch_df: DataFrame, _: WriteLabel) -> None:
        appended_df = request_log.append(batch_df)
        spans_df = materialize(
            _find_affected_spans(appended_df, runs_table.read(appended_df), gap_micros)
        )
        affected_runs_df = spans_df.groupBy(*RUN_KEY).agg(
            F.max("last").alias("ended_at")
        )
        span = TimeSpan.of(spans_df, "first", "last")
        history_df = request_log.between(span.start, span.end)
        run_counts_df = lookup(
            _aggregate_run_counts(affected_runs_df, history_df, gap_micros),
            expected_counts_df,
            "market",
        )
        superseded_keys_df = spans_df.filter(
            "NOT is_new AND first != started_at"
        ).selectExpr("market", "first AS started_at")
        runs_table.upsert(
            run_counts_df.selectExpr(
                "* EXCEPT (searches)", "searches_ok = searches AS complete"
            ),
            superseded_keys_df,
        )

    run_stream(requests_df, outputs, "ingest_runs", process_batch, pace)
    return runs_table.read()


def _time_slot(timestamp_col: str, gap_micros: int) -> Column:
    """Bucket timestamps into gap-sized slots, so a market's requests in the same slot always belong to one run."""
    return floor(unix_micros(timestamp_col) / gap_micros)


def _find_affected_spans(
    requests_df: DataFrame, runs_df: DataFrame, gap_micros: int
) -> DataFrame:
    """Return the (``first``, ``last``) spans of new requests and the runs they join, with the merged ``started_at``.

    A market has at most one new and one existing span per slot, regardless of its request volume.
    """
    new_spans_df = requests_df.groupBy(
        "market", _time_slot("fetched_at", gap_micros)
    ).agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
    spans_df = new_spans_df.selectExpr(
        "market", "first", "last", "true AS is_new"
    ).union(runs_df.selectExpr("market", "started_at", "ended_at", "false"))
    market_window = Window.partitionBy("market").orderBy("first", "is_new")
    max_previous_end = F.max("last").over(
        market_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn(
            "pause", unix_micros("first") - unix_micros(max_previous_end)
        )
        .withColumn(
            "started_at",
            F.max(expr(f"if(pause <= {gap_micros}, NULL, first)")).over(market_window),
        )
        .withColumn("is_touched", F.max("is_new").over(Window.partitionBy(*RUN_KEY)))
        .filter("is_touched")
    )


def _aggregate_run_counts(
    runs_df: DataFrame, requests_df: DataFrame, gap_micros: int
) -> DataFrame:
    run_slots_df = runs_df.withColumn(
        "slot",
        explode(
            sequence(
                _time_slot("started_at", gap_micros), _time_slot("ended_at", gap_micros)
            )
        ),
    )
    return (
        lookup(
            requests_df.withColumn("slot", _time_slot("fetched_at", gap_micros)),
            run_slots_df,
            ["market", "slot"],
        )
        .groupBy(*RUN_KEY, "ended_at", "zip", "categories")
        .agg(
            count_distinct("request_id").alias("requests"),
            F.max("answered").alias("answered"),
        )
        .groupBy(*RUN_KEY, "ended_at")
        .agg(
            F.sum("requests").alias("requests"), F.sum("answered").alias("searches_ok")
        )
    )
