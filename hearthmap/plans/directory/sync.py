"""Incrementally sync the places table with the directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, desc, expr, isnotnull, lit, when

from hearthmap.functions.links import DEFAULT_LINK_BUILDER, LinkBuilder
from hearthmap.operators.directory import (
    SEARCH_KEY,
    filter_ingest_pages,
    normalize_businesses,
    explode_searched_categories,
)
from hearthmap.operators.joins import lookup
from hearthmap.operators.keys import with_new_ids
from hearthmap.operators.lifetimes import follow_pages, is_complete_page
from hearthmap.operators.places import ADDED_COLUMN_DEFAULTS, PLACE_KEY
from hearthmap.operators.ranking import first_per_key
from hearthmap.scratch import materialize
from hearthmap.sources import schemas
from hearthmap.sources.inputs import Inputs
from hearthmap.sources.layout import LookupLayout
from hearthmap.sources.responses import (
    business_answers,
    filter_valid_pages,
    deduplicate_pages,
)
from hearthmap.sources.rewrites import rewrite_files
from hearthmap.sources.tables import WriteLabel, Outputs, Table

# Writer id for the sync. Its last step on ``places`` is the high-water mark: the highest request id applied.
SYNC_WRITER = "directory sync"

CHANGES_SCHEMA = f"{schemas.PLACES_SCHEMA}, added_by bigint, retired_by bigint"
RETIRED_PLACES_SCHEMA = f"{schemas.PLACES_SCHEMA}, retired_by bigint"
PLACE_ORIGINS_SCHEMA = "id bigint, added_by bigint"
# Latest page per search: its names if it was under the result limit, and the highest place id it was applied to.
LAST_PAGES_SCHEMA = "zip string, category string, request_id bigint, names array<string>, highest_id bigint"


def sync_places_with_directory(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    old_table: str = "places",
    links: LinkBuilder = DEFAULT_LINK_BUILDER,
) -> DataFrame:
    """Insert new businesses into ``places`` and retire closed ones, page by page; return active and retired places.

    A page inserts the well-rated names not yet stored for its search. A place is retired once two consecutive pages
    of its search are under the result limit and omit its name; if the name reappears, it is inserted with a new id.
    Each run applies only pages above the high-water mark, and the result does not depend on how pages are batched.

    The first run adopts ``old_table`` in place, regardless of its schema. Every run leaves ``places`` in a layout
    optimized for lookups, and otherwise rewrites only the files that contain a retired place. It appends to
    ``retired_places``, whose versions let downstream jobs track deletions, and to ``place_origins``. Intermediate
    state is stored in ``sync_changes`` and ``sync_last_pages``.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    places = outputs.table("places")
    if not places.exists():
        places.take_over(Table(spark, f"{data_dir}/{old_table}"), ADDED_COLUMN_DEFAULTS)
    # The write to ``places`` is the commit point. After a crash, earlier steps are redone and later ones completed.
    _record_changes(outputs)
    last_applied_id = places.last_step(SYNC_WRITER)
    pages = inputs.spread("business_pages")
    is_applied = (
        col("request_id") <= int(last_applied_id) if last_applied_id else lit(False)
    )
    max_pending_id = pages.filter(~is_applied).agg(F.max("request_id")).first()[0]
    if max_pending_id is None:
        _apply_changes(spark.createDataFrame([], CHANGES_SCHEMA).limit(0), places, None)
    else:
        pending_pages = filter_ingest_pages(
            pages.filter(~is_applied), inputs["zip_areas"], inputs["category_groups"]
        )
        _apply_changes(
            _compute_changes(pending_pages, is_applied, outputs, links),
            places,
            WriteLabel(SYNC_WRITER, str(max_pending_id)),
        )
        _record_changes(outputs)

    all_places = places.read(schemas.PLACES_SCHEMA).unionByName(
        outputs.table("retired_places").read(RETIRED_PLACES_SCHEMA), True
    )
    return all_places.join(
        outputs.table("place_origins").read(PLACE_ORIGINS_SCHEMA), "id", "left"
    ).selectExpr(
        "id",
        "if(added_by IS NULL, id, NULL) AS stored_id",
        *PLACE_KEY,
        "rating",
        "added_by",
        "retired_by",
    )


def _compute_changes(
    pending_pages: DataFrame, is_applied: Column, outputs: Outputs, links: LinkBuilder
) -> DataFrame:
    """Stage and return the full rows that these pages insert or retire, and save the latest page per search."""
    places = outputs.table("places")
    last_pages = outputs.table("sync_last_pages")
    responses = explode_searched_categories(
        deduplicate_pages(
            filter_valid_pages(business_answers(pending_pages)).filter(
                "entries IS NOT NULL"
            )
        )
    )
    pages = materialize(
        responses.select("market", *SEARCH_KEY, "request_id", "entries")
    )
    latest_first = [desc("request_id"), desc("highest_id")]
    previous_state = first_per_key(
        last_pages.read(LAST_PAGES_SCHEMA).filter(is_applied), SEARCH_KEY, latest_first
    )

    existing = places.read(schemas.PLACES_SCHEMA)
    missed = expr("id <= highest_id AND NOT array_contains(names, name) AS missed")
    retired, new_businesses = follow_pages(
        pages,
        lookup(existing, previous_state, SEARCH_KEY, "left").select(
            "id", *PLACE_KEY, missed
        ),
    )
    new_places = normalize_businesses(
        with_new_ids(
            new_businesses, "id", places.highest_id(), [*PLACE_KEY, "added_by"]
        ),
        links,
    )
    changes = new_places.unionByName(
        existing.join(retired, "id"), allowMissingColumns=True
    )
    changes = outputs.table("sync_changes").replace(
        changes.select(schemas.columns(CHANGES_SCHEMA))
    )
    places.reserve_ids(changes)

    names = when(is_complete_page(), array_compact("entries.name"))
    new_state = first_per_key(
        pages.select(*SEARCH_KEY, "request_id", names), SEARCH_KEY, [desc("request_id")]
    )
    last_pages.replace(
        previous_state.union(
            new_state.withColumn("highest_id", lit(places.highest_id()))
        )
    )
    return changes


def _apply_changes(changes: DataFrame, places: Table, label: WriteLabel | None) -> None:
    existing = places.read(schemas.PLACES_SCHEMA)
    retired_ids = changes.filter("added_by IS NULL").select("id")
    inserts = changes.filter("retired_by IS NULL").select(existing.columns)

    def merge_changes(df: DataFrame) -> DataFrame:
        return df.join(retired_ids, "id", "left_anti").unionByName(inserts)

    rewrite_files(
        places,
        existing,
        lambda df: df.join(retired_ids, "id", "left_semi"),
        merge_changes,
        LookupLayout(),
        label,
    )


def _record_changes(outputs: Outputs) -> None:
    """Idempotently append the changes last applied to ``places`` to ``retired_places`` and ``place_origins``."""
    if last_applied_id := outputs.table("places").last_step(SYNC_WRITER):
        changes = outputs.table("sync_changes").read(CHANGES_SCHEMA)
        for name, schema in (
            ("retired_places", RETIRED_PLACES_SCHEMA),
            ("place_origins", PLACE_ORIGINS_SCHEMA),
        ):
            table = outputs.table(name)
            columns = schemas.columns(schema)
            table.compact()
            table.append(
                changes.filter(isnotnull(columns[-1])).select(columns),
                WriteLabel(SYNC_WRITER, last_applied_id),
            )
