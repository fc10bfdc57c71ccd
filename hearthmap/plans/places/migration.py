"""Places table migration: schema evolution, market backfill, unique key enforcement and lookup layout."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count_if, desc, lit

from hearthmap.functions.links import DEFAULT_LINK_BUILDER, LinkBuilder
from hearthmap.operators.joins import lookup
from hearthmap.operators.keys import (
    require_unique,
    find_duplicate_rows,
    unique_key_violations,
)
from hearthmap.operators.markets import backfill_market
from hearthmap.operators.places import (
    ADDED_COLUMN_DEFAULTS,
    PLACE_KEY,
    count_by_market_and_category,
    evolve_places_schema,
)
from hearthmap.operators.ranking import first_per_key
from hearthmap.plans.directory.ingest import pages_fingerprint, extract_new_places
from hearthmap.sources import schemas
from hearthmap.sources.catalog import (
    add_missing_columns,
    register_external_table,
    rename_table,
)
from hearthmap.sources.inputs import Inputs
from hearthmap.sources.layout import find_places, write_lookup_layout
from hearthmap.sources.tables import WriteLabel, Outputs, Table, fingerprint

LOOKUP_COLUMNS = ("market", "category", "zip")

MIGRATION_LABEL = WriteLabel("migration")
POPULATION_WRITER = "population"
POPULATION_STAGES = ("backfilled_places", "removed_places", "added_places")


def migrate_places(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    old_table: str = "places",
) -> DataFrame:
    """Migrate a legacy business table with any schema to the current places table.

    If a job has already committed ``places``, that table is the source, which preserves rows added since.
    See ``migrate_table`` for the steps and the result.
    """
    outputs = Outputs(spark, output_dir)
    target = outputs.table("places")
    if (
        old_table != "places"
        and target.exists()
        and not target.has_label(MIGRATION_LABEL)
    ):
        raise FileExistsError(
            f"cannot rename {old_table}, because {target.root} holds another table"
        )
    source = target if target.exists() else Table(spark, f"{data_dir}/{old_table}")
    source_df = (
        source.read()
        if source.exists()
        else spark.read.parquet(f"{data_dir}/{old_table}.parquet")
    )
    return migrate_table(source_df, Inputs(spark, data_dir)["zip_areas"], outputs)


def migrate_catalog_table(
    spark: SparkSession,
    data_dir: str,
    old_table: str = "restaurants",
    new_table: str = "places",
) -> DataFrame:
    """Rename a legacy business table in the Spark catalog and add its missing columns, without rewriting data.

    If neither table exists, the old one is first registered from ``<old_table>.parquet`` in the data directory.
    Each step is idempotent, so the job can be rerun after an interruption. Returns the places in the catalog
    table, each with the ``backfilled_market`` that its next rewrite should store.
    """
    if not any(map(spark.catalog.tableExists, (old_table, new_table))):
        register_external_table(
            spark, old_table, f"{data_dir}/{old_table.rpartition('.')[2]}.parquet"
        )
    rename_table(spark, old_table, new_table)
    add_missing_columns(spark, new_table, ADDED_COLUMN_DEFAULTS)
    places = spark.table(new_table).withColumn("stored_market", col("market"))
    return backfill_market(places, Inputs(spark, data_dir)["zip_areas"]).selectExpr(
        "id",
        *PLACE_KEY,
        "stored_market AS market",
        "chain",
        "redfin_url",
        "market AS backfilled_market",
    )


def migrate_table(
    source_df: DataFrame, zip_areas: DataFrame, outputs: Outputs
) -> DataFrame:
    """Write ``source_df`` to ``places`` in the lookup layout, adding missing columns and backfilling markets.

    No rows are added or removed. Keys that would violate the unique constraint are reported in
    ``key_violations`` and flagged in the result, and ``place_counts`` holds row counts for validation.
    A rerun only refreshes the reports, unless the table has changed since it was migrated.
    """
    table = outputs.table("places")
    migrated = backfill_market(evolve_places_schema(source_df), zip_areas)
    if not table.has_label(MIGRATION_LABEL, latest=True):
        write_lookup_layout(migrated, table, source_df.count(), MIGRATION_LABEL)
    places = table.read(migrated.schema)

    violations = outputs.table("key_violations").replace(
        unique_key_violations(places, PLACE_KEY)
    )
    outputs.table("place_counts").replace(count_by_market_and_category(places))
    return lookup(places, violations, PLACE_KEY, "left").selectExpr(
        "id",
        *PLACE_KEY,
        "market",
        "chain",
        "redfin_url",
        "row_count IS NOT NULL AS key_conflict",
    )


def migrate_and_populate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    links: LinkBuilder = DEFAULT_LINK_BUILDER,
) -> DataFrame:
    """Backfill markets, deduplicate and ingest new places in one resumable run; return a row count reconciliation.

    Each stage writes a table (``backfilled_places``, ``removed_places``, ``added_places``) and is skipped
    only if the pages and ``places`` are unchanged since it ran; otherwise a new run starts. ``places``
    is published last, and only if its key is unique. In every result row, ``place_count`` is counted
    from the published table and equals ``stored - removed + added``.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    places = outputs.table("places")
    initial = outputs.current("places", inputs.spread("places"))
    pages_hash = pages_fingerprint(inputs)
    run_label = WriteLabel(POPULATION_WRITER, places.last_step(POPULATION_WRITER) or "")
    tables = map(outputs.table, ("places", *POPULATION_STAGES))
    if not (
        run_label.step.endswith(f":{pages_hash}")
        and all(table.has_label(run_label, latest=True) for table in tables)
    ):
        run_label = WriteLabel(
            POPULATION_WRITER,
            f"{places.version or fingerprint(inputs['places'])}:{pages_hash}",
        )

    backfill_stage, dedup_stage, ingest_stage = POPULATION_STAGES
    stored = outputs.stage(
        backfill_stage,
        run_label,
        lambda: backfill_market(initial, inputs["zip_areas"]),
        schemas.PLACES_SCHEMA,
    )
    removed = outputs.stage(
        dedup_stage,
        run_label,
        lambda: find_duplicate_rows(stored, PLACE_KEY),
        schemas.PLACES_SCHEMA,
    )
    added = outputs.stage(
        ingest_stage,
        run_label,
        lambda: extract_new_places(inputs, outputs, stored, links),
        schemas.PLACES_SCHEMA,
    )
    if not places.has_label(run_label):
        final = stored.join(removed, "id", "left_anti").unionByName(added)
        places.replace(
            final, run_label, check=lambda written: require_unique(written, PLACE_KEY)
        )

    parts = {
        "stored": stored,
        "removed": removed,
        "added": added,
        "place_count": places.read(schemas.PLACES_SCHEMA),
    }
    tagged = (
        df.select("market", "category", lit(part).alias("part"))
        for part, df in parts.items()
    )
    grouped = reduce(DataFrame.union, tagged).groupBy("market", "category")
    return grouped.agg(*(count_if(col("part") == part).alias(part) for part in parts))


def market_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count places per market and category after the market backfill, each market's largest categories first."""
    inputs = Inputs(spark, data_dir)
    counts = count_by_market_and_category(
        backfill_market(inputs["places"], inputs["zip_areas"])
    )
    return counts.orderBy(asc_nulls_last("market"), "rank")


def lookup_stored_places(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``places`` in the lookup layout, then query it by its most frequent market, category and zip."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    table = outputs.table("places")
    places = outputs.current("places", inputs["places"])
    stored = write_lookup_layout(
        backfill_market(places, inputs["zip_areas"]), table, places.count()
    )

    values = stored.unpivot([], list(LOOKUP_COLUMNS), "lookup_by", "value").dropna()
    most_frequent = first_per_key(
        values.groupBy("lookup_by", "value").count(),
        ["lookup_by"],
        [desc("count"), "value"],
    )
    columns = ["id", "name", *LOOKUP_COLUMNS]
    result = stored.selectExpr("'' AS lookup_by", *columns).limit(0)
    for lookup_column, value, _ in most_frequent.take(len(LOOKUP_COLUMNS)):
        result = result.union(
            find_places(table, lookup_column, value, columns).select(
                lit(lookup_column), "*"
            )
        )
    return result
