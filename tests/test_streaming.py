"""Streams give the batch result, however their input is cut into files and wherever they are stopped."""

import json
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from hearthmap.sources import tables as table_module
from hearthmap.sources.tables import Outputs
from hearthmap.streaming.listings import stream_geocode_listings, stream_listing_prices
from hearthmap.streaming.monitoring import stream_fetch_health, stream_ingest_runs
from hearthmap.streaming.places import stream_cluster_cells, stream_ingest_places
from hearthmap.streaming.runner import Pace
from hearthmap.streaming.videos import stream_video_library
from tests.awkward import generate_edge_case_tables
from tests.support import (
    Landing,
    assert_matches_spec,
    assert_same_rows,
    at,
    count_scanned_rows,
)

# Each job with the tables that it streams and the number of writes that a batch makes.
STREAMS = {
    stream_ingest_places: (["business_pages"], 4),
    stream_fetch_health: (["business_pages"], 1),
    stream_ingest_runs: (["business_pages"], 2),
    stream_listing_prices: (["listing_feed"], 2),
    stream_geocode_listings: (["listing_feed", "geocode_pages"], 2),
    stream_cluster_cells: (["places"], 1),
    stream_video_library: (["video_pages"], 1),
}


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_batches_restarts_and_a_replay_do_not_change_the_result(
    spark, tmp_path, stop_after, job
):
    tables, (streamed, writes) = generate_edge_case_tables(seed=1), STREAMS[job]
    landing = Landing(tmp_path, streamed, **tables)

    def land(part):
        for name in streamed:
            landing.land(
                name,
                tables[name][
                    part * len(tables[name]) // 3 : (part + 1) * len(tables[name]) // 3
                ],
            )

    land(0)
    landing.run(job, spark)
    land(1)
    land(2)
    with stop_after(writes), pytest.raises(StreamingQueryException):
        landing.run(job, spark)
    assert_matches_spec(landing.run(job, spark), job, landing.folder)


@pytest.fixture
def requests(tmp_path):
    """A landing folder for the pages of a market with one search."""
    return Landing(
        tmp_path,
        ["business_pages"],
        zip_areas=[{"zip": "1", "market": "A", "mapped": True}],
        category_groups=[{"category": "Gym", "aliases": "gyms"}],
    )


def page(number, minutes, status=500, body="{}"):
    search = {"zip": "1", "categories": "gyms"}
    return {
        "request_id": number,
        "fetched_at": at(minutes=minutes),
        "status": status,
        "body": body,
        **search,
    }


def test_a_late_request_joins_two_runs(spark, requests):
    requests.land("business_pages", [page(1, 0), page(2, 20, 200), page(3, 99)])
    assert requests.run(stream_ingest_runs, spark).count() == 3
    requests.land("business_pages", [page(4, 10), page(1, 0)])
    expected = [
        ("A", at(), at(minutes=20), 3, 1, True),
        ("A", at(minutes=99), at(minutes=99), 1, 0, False),
    ]
    assert_same_rows(requests.run(stream_ingest_runs, spark), expected)


def test_health_counts_rows_that_are_days_late(spark, requests):
    for rows in ([page(1, 0)], [page(2, 6000)], [page(3, 6001)], [page(4, 1)]):
        requests.land("business_pages", rows)
    hours = requests.run(stream_fetch_health, spark).select("hour_start", "requests")
    assert_same_rows(hours, [(at(), 2), (at(hours=100), 2)])


@pytest.mark.parametrize(
    "job",
    [
        stream_ingest_places,
        stream_ingest_runs,
        stream_listing_prices,
        stream_geocode_listings,
    ],
)
def test_a_late_batch_reads_no_more_than_an_early_one(
    spark, tmp_path, monkeypatch, job
):
    batches, streamed = 10, STREAMS[job][0]
    zips = [
        {"zip": str(day), "market": str(day), "mapped": True} for day in range(batches)
    ]
    landing = Landing(
        tmp_path,
        streamed,
        zip_areas=zips,
        category_groups=[{"category": "Gym", "aliases": "gyms"}],
    )
    runs, wait = [], StreamingQuery.awaitTermination
    monkeypatch.setattr(
        StreamingQuery,
        "awaitTermination",
        lambda stream: runs.append(stream.runId) or wait(stream),
    )
    monkeypatch.setattr(table_module, "MERGED_AT_ONCE", 4)

    def row(day, number):
        body = json.dumps({"businesses": [{"name": str(number), "rating": 5}]})
        home = {
            "feed_id": number,
            "received_at": at(days=day),
            "address": "1 Oak St",
            "price": 1 + number % 7,
        }
        return {**page(number, day * 24 * 60, 200, body), **home, "zip": str(day)}

    landing.land(streamed[-1], [])
    scanned = []
    for days in (range(2), [2], range(3, batches - 1), [batches - 1]):
        for day in days:
            landing.land(
                streamed[0], [row(day, 100 * day + number) for number in range(100)]
            )
        result = landing.run(job, spark)
        scanned.append(count_scanned_rows(spark, runs[-1]))
    assert 0 < scanned[3] <= 1.1 * scanned[1]
    assert_matches_spec(result, job, landing.folder)


@pytest.mark.parametrize(
    "job", [stream_ingest_places, stream_listing_prices, stream_cluster_cells]
)
def test_a_batch_of_thousands_of_keys_reads_only_its_own_folders(
    spark, tmp_path, monkeypatch, job
):
    zips = [str(number) for number in range(64)]
    stored_rows = 96_000
    streamed = STREAMS[job][0][0]

    def row(number, zip_code):
        home = {
            "feed_id": number,
            "received_at": at(),
            "address": f"{number % stored_rows} Oak St",
            "price": 9,
        }
        point = {"lat": 1 + number % 997 / 20, "lng": 1 + number % 991 / 10}
        return {
            "id": number,
            "name": str(number),
            "category": "Gym",
            "zip": zip_code,
            **home,
            **point,
        }

    stored = [row(number, zips[number % 64]) for number in range(stored_rows)]
    batch = [row(stored_rows + number, "0") for number in range(1100)]
    landing = Landing(
        tmp_path,
        [streamed],
        markets=[
            {"market": zip_code, "zoom": 15.0, "key_chains": []} for zip_code in zips
        ],
        zip_areas=[
            {"zip": zip_code, "market": zip_code, "mapped": True} for zip_code in zips
        ],
        category_groups=[{"category": "Gym", "aliases": "gyms"}],
        places=stored,
    )
    if job is stream_ingest_places:
        bodies = (
            json.dumps({"businesses": [{"name": str(number), "rating": 5}]})
            for number in range(1100)
        )
        stored = [page(-1, 0)]
        batch = [{**page(n, 0, 200, body), "zip": "0"} for n, body in enumerate(bodies)]
    runs, wait = [], StreamingQuery.awaitTermination
    monkeypatch.setattr(
        StreamingQuery,
        "awaitTermination",
        lambda stream: runs.append(stream.runId) or wait(stream),
    )
    for rows in (stored, batch):
        landing.land(streamed, rows)
        result = landing.run(job, spark, folder_rows=2000)
    assert 0 < count_scanned_rows(spark, runs[-1]) < stored_rows / 3
    assert_matches_spec(result, job, landing.folder)


def test_stream_ingest_sets_bad_rows_aside_once(spark, requests, stop_after):
    body = '{"businesses": [{"name": "a", "rating": 4}, {"rating": 5}]}'
    requests.land("business_pages", [page(1, 0), page(2, 0, 200, body)])
    with stop_after(writes=3), pytest.raises(StreamingQueryException):
        requests.run(stream_ingest_places, spark)
    assert_same_rows(
        requests.run(stream_ingest_places, spark).select("name", "request_id"),
        [("a", 2)],
    )
    outputs = Outputs(spark, requests.output)
    assert_same_rows(
        outputs.table("failed_stream_pages").read("request_id bigint"), [(1,)]
    )
    assert_same_rows(
        outputs.table("nameless_entries").read("request_id bigint, pos int"), [(2, 1)]
    )


def test_polling_cluster_cells_notice_a_commit_without_a_landed_file(spark, tmp_path):
    markets = [{"market": "A", "zoom": 9.0}]
    zips = [{"zip": "1", "market": "A", "mapped": True}]
    landing = Landing(tmp_path, ["places"], markets=markets, zip_areas=zips)
    place = spark.sql("SELECT 1L AS id, '1' AS zip, 5D AS lat, 5D AS lng")
    with ThreadPoolExecutor(1) as background:
        job = background.submit(
            stream_cluster_cells,
            spark,
            landing.folder,
            landing.output,
            Pace(poll_seconds=1),
        )
        try:
            wait_until(
                lambda: any(stream.lastProgress for stream in spark.streams.active)
            )
            Outputs(spark, landing.folder).table("places").append(place)
            wait_until(
                lambda: Outputs(spark, landing.output).table("cluster_cells").exists()
            )
        finally:
            for stream in spark.streams.active:
                wait_until(lambda stream=stream: not stream.status["isTriggerActive"])
                stream.stop()
    assert_same_rows(job.result().select("point_count"), [(1,)])


def wait_until(condition, seconds=60):
    deadline = time.monotonic() + seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.05)


def test_a_polling_stream_picks_up_files_until_it_is_stopped(spark, requests):
    with ThreadPoolExecutor(1) as background:
        job = background.submit(
            stream_fetch_health,
            spark,
            requests.folder,
            requests.output,
            Pace(poll_seconds=1),
        )
        while not (spark.streams.active or job.done()):
            time.sleep(0.1)
        for stream in spark.streams.active:
            try:
                for number in (1, 2):
                    requests.land("business_pages", [page(number, 0)])
                    stream.processAllAvailable()
            finally:
                stream.stop()
    assert_same_rows(job.result().select("requests"), [(2,)])
