"""Tests for directory jobs that read stored, pre-parsed pages."""

import pytest

from hearthmap.jobs import discover_jobs
from hearthmap.plans.directory.ingest import store_parsed_pages
from hearthmap.sources import parsed_pages
from hearthmap.sources.inputs import Inputs
from hearthmap.sources.responses import (
    TEXT_SUFFIX,
    business_answers,
    with_parsed_bodies,
)
from hearthmap.specs import load_spec_sql
from tests.awkward import MALFORMED_BODIES, generate_edge_case_tables
from tests.support import (
    Landing,
    assert_matches_spec,
    assert_same_rows,
    at,
    make_df,
    collect_sorted_rows,
)

DIRECTORY_JOBS = [
    job
    for job in discover_jobs().values()
    if ".directory." in job.__module__ and load_spec_sql(job)
]


@pytest.fixture(scope="module")
def mostly_parsed(spark, tmp_path_factory):
    """Return a data directory with stored parsed pages plus raw pages that landed afterwards."""
    tables = generate_edge_case_tables()
    landing = Landing(tmp_path_factory.mktemp("parsed"), ["business_pages"], **tables)
    landing.land("business_pages", tables["business_pages"][30:220])
    store_parsed_pages(spark, landing.folder, landing.folder)
    landing.land(
        "business_pages", tables["business_pages"][:30] + tables["business_pages"][220:]
    )
    assert ("body", "variant") in Inputs(spark, landing.folder)["business_pages"].dtypes
    return landing.folder


@pytest.mark.parametrize("job", DIRECTORY_JOBS)
def test_job_matches_spec_on_parsed_pages(spark, mostly_parsed, job):
    assert_matches_spec(job(spark, mostly_parsed), job, mostly_parsed)


def test_body_is_stored_as_text_when_variant_would_change_the_result(spark):
    # The malformed bodies are synthetic test data.
    valid_bodies = [
        '{"businesses": [{"name": "a", "rating": 4.35, "hours": [9]}, null], "total": 7}',
        "{}",
    ]
    edge_case_bodies = [
        '{"businesses": [{"rating": "4"}]}',
        '{"businesses": [], "businesses": [{}]}',
        f'{{"{TEXT_SUFFIX}": "[]"}}',
    ]
    rows = [
        (200, body) for body in valid_bodies + edge_case_bodies + MALFORMED_BODIES
    ] + [(500, valid_bodies[0]), (None, None)]
    raw_df = make_df(spark, "status int, body string", rows)
    stored_df = with_parsed_bodies(raw_df)
    result_dfs = (
        business_answers(df).selectExpr("problem", "to_json(entries)", "body")
        for df in (stored_df, raw_df)
    )
    assert_same_rows(*result_dfs)
    parsed_df = stored_df.filter(f"body IS NOT NULL AND body:{TEXT_SUFFIX} IS NULL")
    assert_same_rows(
        parsed_df.selectExpr("body:total::int", "body:businesses[0].hours[0]::int"),
        [(7, 9), (None, None)],
    )


def test_incremental_run_parses_only_new_pages(spark, tmp_path, monkeypatch):
    landing = Landing(tmp_path, ["business_pages"])
    parsed_batches = []

    def spy_with_parsed_bodies(pages_df):
        parsed_batches.append(
            [
                request_id
                for (request_id,) in collect_sorted_rows(pages_df.select("request_id"))
            ]
        )
        return with_parsed_bodies(pages_df)

    monkeypatch.setattr(parsed_pages, "with_parsed_bodies", spy_with_parsed_bodies)
    for request_ids in ([3, 5, 5], [5, 1, 7], [3]):
        pages = [
            {"request_id": request_id, "fetched_at": at(), "status": 200, "body": "{}"}
            for request_id in request_ids
        ]
        landing.land("business_pages", pages)
        result_df = store_parsed_pages(spark, landing.folder, landing.output)
    assert parsed_batches == [[3, 5], [1, 7]]
    assert_matches_spec(result_df, store_parsed_pages, landing.folder)
