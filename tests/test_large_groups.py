"""Tests that operators which split a large group across tasks match the single-task result."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, lit, row_number

from hearthmap.functions.periods import HOUR
from hearthmap.operators.as_of import as_of_join_forward
from hearthmap.operators.medians import exact_median
from hearthmap.operators.page_chains import number_pages
from hearthmap.operators.ranking import top_k
from hearthmap.operators.sampling import proportional_sample
from hearthmap.operators.sequences import (
    value_periods,
    with_previous,
    with_running_totals,
)
from hearthmap.operators.set_cover import greedy_cover
from tests import brute_force
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("many_tasks")

RNG = random.Random(0)
EVENTS = [
    (
        RNG.choice(["hot", "hot", "hot", None, f"k{n % 40}"]),
        n,
        n // 300 % 2 + (n % 97 == 0),
    )
    for n in range(2500)
]
WINDOW_CLAUSE = "OVER (PARTITION BY key ORDER BY id)"


@pytest.fixture
def events(spark):
    return make_df(spark, "key string, id bigint, value bigint", EVENTS)


def test_with_previous_matches_window_lag(events):
    result_df = with_previous(events, ["key"], ["id"], ["value"], task_rows=100).select(
        "id", "previous.*"
    )
    assert_same_rows(
        result_df.toDF(*"abc"),
        events.selectExpr(
            "id", f"lag(id) {WINDOW_CLAUSE}", f"lag(value) {WINDOW_CLAUSE}"
        ),
    )


def test_running_totals(events):
    result_df = with_running_totals(
        events, ["key"], ["id"], {"n": lit(1), "sum": col("value")}, task_rows=100
    )
    assert_same_rows(
        result_df,
        events.selectExpr(
            "*", f"row_number() {WINDOW_CLAUSE}", f"sum(value) {WINDOW_CLAUSE}"
        ),
    )


def test_top_k_uses_salting_with_many_shuffle_partitions(events, configure):
    order_by = [desc("value"), "id"]
    unsalted_df = top_k(events, ["key"], order_by, 500)
    configure({"spark.sql.shuffle.partitions": "20000"})
    salted_df = top_k(events.repartition(5), ["key"], order_by, 500)
    configure({"spark.sql.shuffle.partitions": "8"})
    assert (
        "_salt" in get_physical_plan(salted_df)
        and get_physical_plan(salted_df).count("500, Partial") == 2
    )
    assert_same_rows(salted_df, unsalted_df)


def test_top_k_above_window_group_limit_threshold(events):
    order_by = [desc("value"), "id"]
    expected = events.withColumn(
        "rank", row_number().over(Window.partitionBy("key").orderBy(*order_by))
    )
    assert_same_rows(
        top_k(events, ["key"], order_by, 1200), expected.filter("rank <= 1200")
    )


def test_value_periods_spanning_multiple_blocks(events):
    expected = []
    for key in {event[0] for event in EVENTS}:
        runs = [
            list(run)
            for _, run in groupby(
                (e for e in EVENTS if e[0] == key), lambda event: event[2]
            )
        ]
        ends = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (key, n + 1, run[0][2], run[0][1], ends[n], len(run))
            for n, run in enumerate(runs)
        ]
    assert_same_rows(
        value_periods(events, ["key"], "id", "value", task_rows=100), expected
    )


@pytest.mark.parametrize("accuracy", [10_000, 50])
def test_median_is_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(accuracy)
    groups = {
        size: [rng.lognormvariate(0, 3) for _ in range(size)]
        for size in [*range(1, 120), 5000, 5001]
    }
    groups |= {None: [1.0, 1.0, 2.0, 2.0], 0: [3.0] * 50 + [9.0] * 49}
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    rng.shuffle(rows)
    result_df = exact_median(
        make_df(spark, "key int, value double", rows),
        ["key"],
        "value",
        "median",
        accuracy,
    )
    assert_same_rows(
        result_df,
        [
            (key, len(values), statistics.median(values))
            for key, values in groups.items()
        ],
    )


@pytest.mark.parametrize("task_members", [10_000, 40])
def test_greedy_cover(spark, task_members):
    rng = random.Random(2)
    groups = {
        group: {
            (f"s{n}",): {0, *rng.sample(range(4 * num_sets), rng.randrange(9))}
            for n in range(num_sets)
        }
        for group, num_sets in {"large": 70, "small": 4}.items()
    }
    rows = [
        (group, name, item)
        for group, sets in groups.items()
        for (name,), items in sets.items()
        for item in items
    ]
    result_df = greedy_cover(
        make_df(spark, "g string, s string, item int", rows),
        "g",
        ["s"],
        "item",
        95,
        task_members,
    )
    assert_same_rows(
        result_df,
        [
            (g, *pick)
            for g, sets in groups.items()
            for pick in brute_force.greedy_set_cover(sets, 95)
        ],
    )


@pytest.mark.parametrize("row_pages", [500, 1])
def test_number_pages_handles_long_cyclic_broken_and_headless_chains(spark, row_pages):
    tokens = ["", *(f"t{n}" for n in range(1, 40))]
    links = [
        ("long", token, next_token)
        for token, next_token in zip(tokens, [*tokens[1:], None], strict=True)
    ]
    links += [
        ("loop", "", "a"),
        ("loop", "a", "b"),
        ("loop", "b", "a"),
        ("loop", "stray", "a"),
    ]
    links += [
        ("broken", "", "gone"),
        ("broken", "later", None),
        ("headless", "a", "b"),
        ("headless", "b", None),
    ]
    expected = [("long", token, n) for n, token in enumerate(tokens, 1)]
    expected += [("loop", "", 1), ("loop", "a", 2), ("loop", "b", 3), ("broken", "", 1)]
    result_df = number_pages(
        make_df(spark, "q string, token string, next_token string", links), row_pages
    )
    assert_same_rows(result_df, expected)


def test_forward_as_of_join_matches_first_reply_within_tolerance(spark):
    rng = random.Random(4)
    event_rows, reply_rows = (
        [
            (
                rng.choice(["hot", "hot", "rare", None]),
                at(minutes=20 * rng.randrange(150)),
                n,
            )
            for n in range(count)
        ]
        for count in (300, 90)
    )
    expected = []
    for key, event_ts, event_id in event_rows:
        delays = [
            ((reply_ts - event_ts).total_seconds(), n)
            for reply_key, reply_ts, n in reply_rows
            if key and reply_key == key
        ]
        expected.append(
            (
                event_id,
                min(
                    (delay for delay in delays if 0 <= delay[0] <= 3600),
                    default=(0, None),
                )[1],
            )
        )
    events_df, replies_df = (
        make_df(spark, "key string, moment timestamp, id int", rows)
        for rows in (event_rows, reply_rows)
    )
    result_df = as_of_join_forward(events_df, replies_df, "key", "moment", "id", HOUR)
    assert_same_rows(result_df.selectExpr("id", "reply.id AS reply_id"), expected)


def test_stratified_sample_has_exact_size_and_proportions_regardless_of_row_order(
    events,
):
    def draw_sample(df, seed):
        return collect_sorted_rows(
            proportional_sample(
                df.withColumn("area", col("value")), "area", "key", 100, seed
            )
        )

    sample = draw_sample(events, 0)
    assert (
        sample
        == draw_sample(events.orderBy(desc("id")).repartition(3), 0)
        != draw_sample(events, 1)
    )
    area_sizes = Counter(e[2] for e in EVENTS)
    stratum_sizes = Counter((e[2], e[0]) for e in EVENTS)
    sample_counts = defaultdict(int)
    for key, _, _, area, stratum_size in sample:
        assert stratum_size == stratum_sizes[area, key]
        sample_counts[area, key] += 1
    assert Counter(row[3] for row in sample) == {
        area: min(size, 100) for area, size in area_sizes.items()
    }
    assert all(
        abs(sample_counts[area, key] - size * min(1, 100 / area_sizes[area])) < 1
        for (area, key), size in stratum_sizes.items()
    )
