"""Derive when places are added and retired from each search's sequence of directory pages.

A page *misses* a name if it is below the result limit (a short page) and does not list that name. Two misses on
consecutive pages of a search retire the place. A full page may be truncated, so it is not a miss and resets the count.

Replaying the pages one by one against all of a search's places would be serial and quadratic. Instead, each page
gets a ``due`` request id at which a place last seen on it would be retired: the end of the next pair of short pages.
Each sighting then only checks whether the name reappears by then, so the work scales with the number of entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    bitwise_not,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    size,
    struct,
    when,
)

from hearthmap.operators.directory import AREA_LIMIT, SEARCH_KEY, well_rated_entries
from hearthmap.operators.joins import lookup
from hearthmap.operators.places import PLACE_KEY
from hearthmap.operators.ranking import first_per_key
from hearthmap.operators.sequences import (
    MAX_ROWS_PER_TASK,
    with_previous,
    with_running_totals,
)
from hearthmap.scratch import materialize


def is_complete_page() -> Column:
    """Return whether a page is below the result limit and therefore lists all results of its search."""
    return size("entries") < AREA_LIMIT


def follow_pages(
    pages: DataFrame, places: DataFrame, task_rows: int = MAX_ROWS_PER_TASK
) -> tuple[DataFrame, DataFrame]:
    """Apply stored ``pages`` (search, ``request_id``, ``entries``) in order to ``places`` (``id``, key, ``missed``).

    ``missed`` indicates that the page preceding this batch missed the place. Returns the retired places (``id``,
    ``retired_by``) and the new places. Each new place has the page that added it (``added_by``), that page's first
    well-rated entry with its name, and a nullable ``retired_by``. Places and entries with a null name are ignored.
    """
    # A name is seen at most once per page, so if every search's pages fit in one task, so do each name's sightings.
    all_groups_fit = (
        pages.groupBy(*SEARCH_KEY).count().filter(f"count > {task_rows}").isEmpty()
    )
    split_threshold = None if all_groups_fit else task_rows
    timeline = _build_page_timeline(pages, split_threshold)
    intervals = materialize(_presence_intervals(pages, timeline, split_threshold))

    first_page = F.min(struct("request_id", "short"))
    initial_deadlines = timeline.groupBy(*SEARCH_KEY).agg(
        when(first_page["short"], first_page["request_id"]).alias("short_first"),
        F.min("pair_end").alias("first_pair_end"),
    )
    searched_places = lookup(
        places.filter("name IS NOT NULL"), initial_deadlines, SEARCH_KEY
    )
    searched_places = searched_places.withColumn(
        "due", expr("coalesce(if(missed, short_first, NULL), first_pair_end)")
    )
    joined = lookup(
        searched_places,
        first_per_key(intervals, PLACE_KEY, ["first_seen"]),
        PLACE_KEY,
        "left",
    )
    joined = joined.withColumn(
        "in_time", expr("first_seen <= coalesce(due, first_seen)")
    )

    # Keep only the stored places that are retired or that prevent an interval from inserting a duplicate name.
    interval_key = [*PLACE_KEY, "first_seen"]
    status_exprs = [
        "if(in_time, retired_by, due) AS retired_by",
        "in_time AND added_by IS NOT NULL AS holds_name",
    ]
    joined = materialize(
        joined.selectExpr("id", *interval_key, *status_exprs).filter(
            "retired_by IS NOT NULL OR holds_name"
        )
    )
    retired = joined.select("id", "retired_by").filter("retired_by IS NOT NULL")

    existing_keys = joined.filter("holds_name").select(interval_key).distinct()
    new_intervals = lookup(
        intervals.filter("added_by IS NOT NULL"),
        existing_keys,
        interval_key,
        "left_anti",
    )
    entry = F.filter(well_rated_entries(), lambda entry: entry["name"] == col("name"))[
        0
    ]
    source_pages = pages.withColumnRenamed("request_id", "added_by")
    new_places = lookup(
        new_intervals, source_pages, [*SEARCH_KEY, "added_by"]
    ).withColumn("entry", entry)
    return retired, new_places.selectExpr(
        "* EXCEPT (name, entries, entry, first_seen)", "entry.*"
    )


def _build_page_timeline(pages: DataFrame, task_rows: int | None) -> DataFrame:
    """Return each page with ``pair_end`` if it starts a pair of short pages, and the running count of ``pairs``."""
    rows = _with_next(
        pages.select(*SEARCH_KEY, "request_id", is_complete_page().alias("short")),
        SEARCH_KEY,
        ["short"],
        task_rows,
    )
    rows = rows.selectExpr(
        "* EXCEPT (next)", "if(short AND next.short, next.request_id, NULL) AS pair_end"
    )
    pair_starts = {"pairs": isnotnull("pair_end").cast("int")}
    return materialize(
        with_running_totals(rows, SEARCH_KEY, ["request_id"], pair_starts, task_rows)
    )


def _presence_intervals(
    pages: DataFrame, timeline: DataFrame, task_rows: int | None
) -> DataFrame:
    """Group each key's sightings into intervals: ``first_seen``, ``added_by`` (first well rated), ``retired_by``."""
    next_pairs = timeline.filter("pair_end IS NOT NULL").selectExpr(
        *SEARCH_KEY, "pairs - 1 AS pairs", "pair_end AS due"
    )
    deadlines = lookup(timeline, next_pairs, [*SEARCH_KEY, "pairs"], "left")
    page_names = pages.withColumn("good", well_rated_entries()["name"]).join(
        deadlines, [*SEARCH_KEY, "request_id"]
    )
    page_names = page_names.withColumn(
        "name", explode(array_distinct(array_compact("entries.name")))
    )
    sightings = page_names.selectExpr(
        *PLACE_KEY, "request_id", "due", "array_contains(good, name) AS is_good"
    )
    # Materialize only when checking for oversized groups, which reads the sightings more than once.
    sightings = sightings if task_rows is None else materialize(sightings)
    retired_by = expr("if(next IS NULL OR due < next.request_id, due, NULL)")
    sightings = _with_next(sightings, PLACE_KEY, [], task_rows).withColumn(
        "retired_by", retired_by
    )
    interval_ends = {"stay": isnotnull("retired_by").cast("int")}
    return (
        with_running_totals(
            sightings, PLACE_KEY, [desc("request_id")], interval_ends, task_rows
        )
        .groupBy(*PLACE_KEY, "stay")
        .agg(
            F.min("request_id").alias("first_seen"),
            expr("min(request_id) FILTER (WHERE is_good) AS added_by"),
            F.max("retired_by").alias("retired_by"),
        )
        .drop("stay")
    )


def _with_next(
    rows: DataFrame, keys: tuple[str, ...], value_cols: list[str], task_rows: int | None
) -> DataFrame:
    with_reverse_key = rows.withColumn("_back", bitwise_not("request_id"))
    paired = with_previous(
        with_reverse_key, keys, ["_back"], ["request_id", *value_cols], task_rows
    )
    return paired.withColumnRenamed("previous", "next").drop("_back")
