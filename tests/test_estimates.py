"""Tests for approximate, ML and greedy jobs, validated against exact results and holdout data."""

import math
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from hearthmap.operators.similar_vectors import find_most_similar
from hearthmap.plans.directory.coverage import (
    approx_businesses_seen,
    plan_covering_searches,
)
from hearthmap.plans.listings.prices import PERCENTILES, approx_price_quantiles
from hearthmap.plans.listings.valuation import estimate_home_prices
from hearthmap.plans.maps.pages import sample_map_places
from hearthmap.plans.neighborhoods.character import (
    neighborhood_types,
    similar_neighborhoods,
)
from hearthmap.plans.places.categories import predict_place_category
from hearthmap.plans.videos.ranking import learn_video_ranking
from hearthmap.sources.tables import Outputs
from hearthmap.specs import load_spec_sql
from tests import brute_force
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    make_df,
    query,
    collect_sorted_rows,
    run_sql,
    sample_dir,
    write_inputs,
)


def run_companion_spec(job, name, data_dir):
    return collect_sorted_rows(run_sql(load_spec_sql(job, name), data_dir))


def read_report(spark, output_dir, name, schema):
    return Outputs(spark, str(output_dir)).table(name).read(schema).first()


def test_covering_searches_match_greedy_set_cover(spark, data_dir):
    markets = defaultdict(dict)
    for market, *search, urls in run_companion_spec(
        plan_covering_searches, "latest_search_results", data_dir
    ):
        markets[market][tuple(search)] = set(urls)
    expected = [
        (market, *pick)
        for market, sets in markets.items()
        for pick in brute_force.greedy_set_cover(sets, 90)
    ]
    assert_same_rows(plan_covering_searches(spark, data_dir), expected)


def test_approx_distinct_business_count_is_within_tolerance(spark, data_dir):
    exact_rows = run_companion_spec(
        approx_businesses_seen, "exact_businesses_seen", data_dir
    )
    for row, exact_row in zip(
        collect_sorted_rows(approx_businesses_seen(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert row[:3] == exact_row[:3] and row[3] == pytest.approx(
            exact_row[3], rel=0.03, abs=1
        )


def test_price_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    prices = dict(
        run_companion_spec(approx_price_quantiles, "sorted_asking_prices", data_dir)
    )
    rows = approx_price_quantiles(spark, data_dir).collect()
    assert Counter(row[:2] for row in rows) == {
        (market, pct): 1 for market in prices for pct in PERCENTILES
    }
    for market, pct, num_homes, price in rows:
        min_rank = max(math.floor((pct - 1) / 100 * num_homes), 1)
        max_rank = math.ceil((pct + 1) / 100 * num_homes)
        assert (
            num_homes == len(prices[market])
            and price in prices[market][min_rank - 1 : max_rank]
        )


def test_map_sample_fills_each_page_with_geocoded_places(spark, data_dir):
    count_expr = "count(*) OVER (PARTITION BY market, category)"
    geocoded = query(
        f"SELECT market, id, category, {count_expr} FROM market_places WHERE x IS NOT NULL",
        data_dir,
    )
    sample = collect_sorted_rows(sample_map_places(spark, data_dir))
    assert len(set(sample)) == len(sample) and set(sample) <= set(geocoded)
    assert Counter(row[0] for row in sample) == {
        m: min(n, 500) for m, n in Counter(row[0] for row in geocoded).items()
    }


def compute_zip_mixes(data_dir):
    return run_companion_spec(similar_neighborhoods, "zip_category_mixes", data_dir)


def measure_neighbor_recall(results, items):
    """Assert that every item has a full neighbor list with exact cosine similarities, and return recall@5."""
    index = {item[0]: i for i, item in enumerate(items)}
    unit_vectors = np.array(
        [np.array(item[2]) / np.linalg.norm(item[2]) for item in items]
    )
    groups = np.array([item[1] for item in items])
    neighbors, hits = defaultdict(list), []
    for item_id, neighbor_id, rank, similarity in results:
        assert groups[index[item_id]] != groups[index[neighbor_id]]
        assert math.isclose(
            similarity, unit_vectors[index[item_id]] @ unit_vectors[index[neighbor_id]]
        )
        neighbors[item_id].append((rank, similarity))
    for item_id, i in index.items():
        top_k = np.sort(unit_vectors[groups != groups[i]] @ unit_vectors[i])[-5:]
        assert [
            rank for rank, _ in sorted(neighbors[item_id], key=lambda e: (-e[1], e[0]))
        ] == list(range(1, len(top_k) + 1))
        hits += [similarity >= top_k[0] - 1e-9 for _, similarity in neighbors[item_id]]
    return np.mean(hits) if hits else 1


def test_similar_neighborhoods(spark, data_dir):
    assert (
        measure_neighbor_recall(
            similar_neighborhoods(spark, data_dir).collect(),
            compute_zip_mixes(data_dir),
        )
        == 1
    )


def test_similar_neighborhoods_are_exact_with_thousands_of_zips(spark, tmp_path):
    rng = np.random.default_rng(0)
    categories = [
        rng.choice(11, 25, p=probs) for probs in rng.dirichlet(np.ones(11), 4200)
    ]
    input_dir = write_inputs(
        tmp_path,
        category_groups=[{"category": str(category)} for category in range(11)],
        zip_areas=[
            {"zip": str(n), "market": str(n // 4), "mapped": True}
            for n in range(len(categories))
        ],
        places=(
            {"id": n, "zip": str(n // 25), "category": str(category)}
            for n, category in enumerate(np.concatenate(categories))
        ),
    )
    assert (
        measure_neighbor_recall(
            similar_neighborhoods(spark, input_dir).collect(),
            compute_zip_mixes(input_dir),
        )
        == 1
    )


def test_finds_all_neighbors_with_many_duplicate_unit_vectors(spark):
    vectors = np.random.default_rng(0).dirichlet(np.ones(11), 4000).tolist() + [
        [1.0 + n] * 11 for n in range(2000)
    ]
    items = [(n, n // 4, vector) for n, vector in enumerate(vectors)]
    neighbors_df = find_most_similar(
        make_df(spark, "id int, group int, vector array<double>", items),
        5,
        leaf_vectors=400,
    )
    assert (
        measure_neighbor_recall(
            neighbors_df.select("id", "similar_id", "rank", "similarity").collect(),
            items,
        )
        == 1
    )


def test_neighbor_lists_are_complete_with_skewed_groups(spark):
    vectors = np.random.default_rng(1).random((300, 4)).tolist()
    items = [(n, max(n, 296), vector) for n, vector in enumerate(vectors)]
    neighbors_df = find_most_similar(
        make_df(spark, "id int, group int, vector array<double>", items),
        5,
        leaf_vectors=100,
    )
    assert (
        measure_neighbor_recall(
            neighbors_df.select("id", "similar_id", "rank", "similarity").collect(),
            items,
        )
        == 1
    )


def test_neighborhood_clusters_explain_at_least_half_the_variance(spark, data_dir):
    shares = {
        zip_code: np.array(counts) / sum(counts)
        for zip_code, _, counts in compute_zip_mixes(data_dir)
    }
    rows = neighborhood_types(spark, data_dir).collect()
    assert sorted(row.zip for row in rows) == sorted(shares)
    for row in rows:
        centroid = np.mean(
            [shares[other.zip] for other in rows if other.type_id == row.type_id],
            axis=0,
        )
        assert 0 <= row.type_id < 5 and row.distance == pytest.approx(
            np.linalg.norm(shares[row.zip] - centroid)
        )
    if len(rows) >= 20:
        assert (
            sum(row.distance**2 for row in rows)
            <= 0.5 * len(rows) * np.var(list(shares.values()), axis=0).sum()
        )


def test_category_model_is_accurate_on_holdout(spark, tmp_path):
    holdout = (
        predict_place_category(spark, sample_dir("sf0.01"), str(tmp_path))
        .filter("role = 'holdout'")
        .collect()
    )
    accuracy = statistics.mean(
        row.predicted_category == row.category for row in holdout
    )
    assert accuracy > 0.75
    assert read_report(spark, tmp_path, "category_accuracy", "accuracy double")[
        0
    ] == pytest.approx(accuracy)


def test_price_model_beats_median_baseline_on_holdout(spark, tmp_path):
    data_dir = sample_dir("sf0.01")
    holdout = (
        estimate_home_prices(spark, data_dir, str(tmp_path))
        .filter("role = 'holdout'")
        .collect()
    )
    [(median,)] = query(
        "SELECT median(price) FROM home_listings WHERE price > 0 AND listing_id % 5 > 0",
        data_dir,
    )
    error = statistics.median(
        abs(row.estimated_price - row.price) / row.price for row in holdout
    )
    assert error < 0.4 * statistics.median(
        abs(median - row.price) / row.price for row in holdout
    )
    assert read_report(
        spark, tmp_path, "price_estimate_error", "median_relative_error double"
    )[0] == pytest.approx(error)


def test_models_score_every_eligible_row(spark, data_dir):
    known_categories = {
        category
        for (category,) in query("SELECT category FROM category_groups", data_dir)
    }
    places = query(
        "SELECT id, category FROM places WHERE trim(name, ' ') <> ''", data_dir
    )
    predicted = predict_place_category(spark, data_dir).collect()
    assert sorted(row.id for row in predicted) == sorted(
        n for n, category in places if category not in known_categories or n % 5 == 0
    )
    assert all(
        row.predicted_category in known_categories and 0 <= row.confidence <= 1
        for row in predicted
    )

    homes = query(
        "SELECT listing_id, coalesce(price, 0) FROM home_listings WHERE sqft > 0",
        data_dir,
    )
    estimated = estimate_home_prices(spark, data_dir).collect()
    assert sorted(row.listing_id for row in estimated) == sorted(
        n for n, price in homes if price <= 0 or n % 5 == 0
    )
    assert all(0 < row.estimated_price < math.inf for row in estimated)

    expected_sql = "SELECT market, rank FROM markets JOIN video_rankings ON q = video_query WHERE rank <= video_limit"
    assert_same_rows(
        learn_video_ranking(spark, data_dir).select("market", "rank"),
        query(expected_sql, data_dir),
    )


def test_holdout_labels_do_not_leak_into_training(spark, awkward_dir, tmp_path):
    tables = generate_edge_case_tables()
    for place in tables["places"]:
        if place["id"] % 5 == 0 and place["category"] == "Coffee":
            place["category"] = "Gym"
    for home in tables["home_listings"]:
        if home["listing_id"] % 5 == 0 and home["price"]:
            home["price"] *= 2
    modified_dir = write_inputs(tmp_path, **tables)
    for job, label_col in [
        (predict_place_category, "category"),
        (estimate_home_prices, "price"),
    ]:
        assert_same_rows(
            job(spark, modified_dir).drop(label_col),
            job(spark, awkward_dir).drop(label_col),
        )


def test_video_ranking_model_beats_keyword_baseline_on_holdout(spark, tmp_path):
    learn_video_ranking(spark, sample_dir("sf0.1"), str(tmp_path))
    model_accuracy, keyword_accuracy = read_report(
        spark,
        tmp_path,
        "video_ranking_model",
        "accuracy double, keyword_accuracy double",
    )
    assert model_accuracy > keyword_accuracy + 0.03 and model_accuracy > 0.55
