"""Tests for column expressions against hand-computed values."""

from math import inf, nan
from urllib.parse import quote

import pytest
from pyspark.sql.functions import array, lit

from hearthmap.functions import display, geo, numbers, periods, text
from hearthmap.functions.links import LinkBuilder, uri_component
from tests import brute_force
from tests.support import at, make_df

PRINTABLE = "".join(map(chr, range(32, 127))) + "é茶🏡%21"

CASES = {
    "leading_number": (
        numbers.leading_number,
        "a string",
        {
            "4.5abc": 4.5,
            " 45e-1": 4.5,
            "+.5": 0.5,
            "-12.°": -12.0,
            "1e": 1.0,
            "e1": None,
            "": None,
            None: None,
        },
    ),
    "decimal_number": (
        numbers.decimal_number,
        "a string",
        {"-1.5": -1.5, "34d": None, "NaN": None, "0x1p3": None},
    ),
    "whole_number": (
        numbers.whole_number,
        "a string",
        {"007": 7, "7\n": None, "-1": None, "٣": None, "9" * 19: None},
    ),
    "rated_at_least": (
        numbers.rated_at_least,
        "a double",
        {3.9: False, 4.0: True, nan: False, None: None},
    ),
    "match_key": (
        text.match_key,
        "a string",
        {"  12  OAK   St ": "12 oak st", "a\tb": "a\tb", " ": "", None: None},
    ),
    "words": (
        text.words,
        "a string",
        {"Río's #4, TOUR½": ["río", "s", "4", "tour"], "İz": ["i̇z"], "!!": []},
    ),
    "grams": (
        lambda col: text.grams(col, 3),
        "a string",
        {"aaaab": ["aaa", "aab"], "🏡\n🌵x": ["🏡\n🌵", "\n🌵x"], "🏡🌵": []},
    ),
    "uri_component": (
        uri_component,
        "a string",
        {PRINTABLE: quote(PRINTABLE, safe="!*'()")},
    ),
    "ride_link": (
        LinkBuilder(ride_template="go:{}/now").ride,
        "a string, b string",
        {
            ("5 O'Hare St #2", "Town"): "go:5%20O'Hare%20St%20%232%20Town/now",
            (None, None): "go:%20/now",
        },
    ),
    "star_rating": (
        display.star_rating,
        "a double",
        {
            4.25: "4.3 ★★★★☆",
            4.35: "4.3 ★★★★☆",
            4.96: "5.0 ★★★★☆",
            7.5: "7.5 ★★★★★",
            -0.25: "-0.3 ☆☆☆☆☆",
        }
        | dict.fromkeys([0.0, nan, inf, None]),
    ),
    "dollars": (
        display.dollars,
        "a bigint",
        {1_250_000: "$1,250,000", 2**33: "$8,589,934,592", 0: "", None: ""},
    ),
    "home_facts": (
        display.home_facts,
        "a int, b double, c int",
        {
            (4, 2.5, 3120): "4 bd · 2.5 ba · 3,120 sqft",
            (0, 2.0, 900): "2 ba · 900 sqft",
            (None, nan, 0): "",
        },
    ),
    "short_count": (
        display.short_count,
        "a bigint",
        {
            999: "999",
            1049: "1k",
            1050: "1.1k",
            9949: "9.9k",
            9950: "10k",
            12_499: "12k",
            12_500: "13k",
        },
    ),
    "is_located": (
        geo.is_located,
        "a double, b double",
        {(90.0, -180.0): True}
        | dict.fromkeys([(0.0, 1.0), (1.0, None), (nan, 1.0), (90.1, 1.0)], False),
    ),
    "tile_index": (
        lambda lat, lng: array(
            geo.tile_index(geo.lng_to_mercator_x(lng), lit(2)),
            geo.tile_index(geo.lat_to_mercator_y(lat), lit(2)),
        ),
        "a double, b double",
        {(90.0, 180.0): [3, 0], (-90.0, -180.0): [0, 3], (34.0, -118.0): [0, 1]},
    ),
    "week_start": (
        periods.week_start,
        "a timestamp",
        {
            at(): at(),
            at(microseconds=-1): at(days=-7),
            at(days=69): at(days=63),
            at(weeks=-3000, days=2): at(weeks=-3000),
        },
    ),
}


def evaluate(spark, function, schema, arguments):
    df = make_df(
        spark,
        schema,
        [values if isinstance(values, tuple) else (values,) for values in arguments],
    )
    return df.select(function(*df.columns)).toArrow().column(0).to_pylist()


@pytest.mark.parametrize("name", CASES)
def test_expression(spark, name):
    function, schema, expected = CASES[name]
    assert evaluate(spark, function, schema, expected) == list(expected.values())


def test_direct_and_chord_distances_match_reference_from_metres_to_antipodes(spark):
    pairs = [
        (10.0, 179.9, 10.0 + 1e-5 * 3**step % 70, -179.9 - step % 2 * 0.1)
        for step in range(20)
    ]
    pairs += [
        (89.99, 0.1, 89.99, -179.9),
        (10.0, 20.0, -10.0, -160.1),
        (5.0, 5.0, 5.0, 5.0),
    ]
    schema = "a double, b double, c double, d double"
    expected = [brute_force.metres(p[:2], p[2:]) for p in pairs]

    def distance_via_chord(lat1, lng1, lat2, lng2):
        return geo.chord_to_great_circle_m(
            geo.chord_distance(geo.position(lat1, lng1), geo.position(lat2, lng2))
        )

    assert evaluate(spark, geo.distance_m, schema, pairs) == expected
    assert evaluate(spark, distance_via_chord, schema, pairs) == expected
