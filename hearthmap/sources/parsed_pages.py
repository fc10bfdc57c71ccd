"""Store business directory pages with parsed bodies, so that downstream jobs do not have to parse them again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hearthmap.operators.joins import repartition_across_cores
from hearthmap.scratch import materialize
from hearthmap.sources import schemas
from hearthmap.sources.responses import (
    deduplicate_pages,
    with_parsed_bodies,
    wrap_as_variant,
)
from hearthmap.sources.tables import Table

PARSED_PAGES_TABLE = "parsed_business_pages"


def parse_new_pages(raw_pages: DataFrame, parsed: Table) -> None:
    """Deduplicate, parse and append the pages that are not yet in the table."""
    parsed.compact()
    new_df = _find_unparsed_pages(raw_pages, parsed) if parsed.exists() else raw_pages
    if new_df is not None:
        parsed.append(
            with_parsed_bodies(
                deduplicate_pages(repartition_across_cores(new_df, "request_id"))
            )
        )


def read_all_pages(raw_pages: DataFrame, parsed: Table) -> DataFrame:
    """Return the parsed pages plus any that have arrived since, whose bodies are raw text wrapped in a variant."""
    stored_df = parsed.read(schemas.PARSED_BUSINESS_PAGES_SCHEMA)
    new_df = _find_unparsed_pages(raw_pages, parsed)
    return (
        stored_df
        if new_df is None
        else stored_df.union(new_df.withColumn("body", wrap_as_variant("body")))
    )


def _find_unparsed_pages(raw_pages: DataFrame, parsed: Table) -> DataFrame | None:
    """Return the pages whose ids are not in the table, or None if there are none.

    New ids are usually high, so filtering on the lowest new id avoids reading old bodies.
    """
    new_ids = raw_pages.select("request_id").join(
        parsed.read("request_id bigint"), "request_id", "left_anti"
    )
    new_ids = materialize(new_ids)
    min_new_id = new_ids.agg(F.min("request_id")).first()[0]
    if min_new_id is None:
        return None
    return raw_pages.filter(col("request_id") >= min_new_id).join(
        new_ids, "request_id", "left_semi"
    )
