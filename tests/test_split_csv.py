"""Tests for parallel reads of a single CSV file with quoted line breaks. The malformed files are synthetic."""

import random

import pytest

from hearthmap.sources import schemas, split_csv
from hearthmap.sources.listing_files import read_listing_seed, write_listing_seed
from tests.support import assert_same_rows, at, make_df, collect_sorted_rows

HEADER = ",".join(
    [
        "feed_id",
        "received_at",
        "address",
        "price",
        "beds",
        "baths",
        "sqft",
        "zip",
        "redfin_url",
    ]
)


@pytest.fixture
def small_splits(configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )


@pytest.mark.usefixtures("small_splits")
def test_multiline_csv_round_trips_across_many_splits(spark, tmp_path):
    rng = random.Random(0)
    tokens = [
        "\n",
        "\n\n",
        "\r\n",
        "\r",
        '"',
        '""',
        '"\n"',
        ",",
        "\\",
        " ",
        "#",
        "茶🏡",
        "\n7,,a,,,,,,b\n",
        HEADER,
    ]
    texts = [
        None,
        "",
        "line\n" * 2000,
        *("".join(rng.choices(tokens, k=rng.randrange(7))) for _ in range(600)),
    ]
    rows = [
        (n, at(seconds=n), text, 2**40, None, 2.5, 0, "00123", rng.choice(texts))
        for n, text in enumerate(texts)
    ]
    path = str(tmp_path / "drop")
    write_listing_seed(
        make_df(spark, schemas.LISTING_FEED_SCHEMA, rows + rows[:9]).coalesce(1),
        path,
        "csv",
    )

    lines_df = spark.read.text(path, lineSep="\n")
    flips_per_split = (
        split_csv.count_quotes(lines_df).groupBy("file", "split").max("flips").collect()
    )
    assert (
        lines_df.rdd.getNumPartitions() > 30
        and sum(flips % 2 for *_, flips in flips_per_split) > 5
    )
    assert_same_rows(
        read_listing_seed(spark, path, "csv", task_bytes=2000), rows + rows[:9]
    )


def test_split_and_unsplit_reads_of_external_csv_match(spark, tmp_path):
    records = [
        '1,,"",,3,2.5,,00123,page',
        "",
        '2,,"a\r\nb",,,,,,"c\r"',
        '3,,  x ,,,,,,""',
        "4,,,,,,,,",
    ]
    (tmp_path / "large.csv").write_bytes(
        "\r\n".join(["﻿" + HEADER.upper(), *records]).encode()
    )
    (tmp_path / "small.csv").write_bytes(f"{HEADER}\n5,,,,,,,,\n".encode())
    (tmp_path / "empty.csv").touch()
    expected = collect_sorted_rows(read_listing_seed(spark, str(tmp_path), "csv"))
    assert [row[0] for row in expected] == [1, 2, 3, 4, 5]
    assert_same_rows(
        read_listing_seed(spark, str(tmp_path), "csv", task_bytes=100), expected
    )


@pytest.mark.parametrize(
    ("lines", "complaint"),
    [
        ([HEADER.replace("beds", "rooms"), "1,,,,,,,,"], "should have the columns"),
        ([HEADER, '1,,"open,,,,,,', "2,,,,,,,,"], "never closed"),
        ([HEADER, "one,,,,,,,,"], "(?i)malformed"),
        ([HEADER, '1,,5" pipe,,,,,,', '2,,6" pipe,,,,,,'], "(?i)malformed"),
        (
            [HEADER, '1,,5" pipe,,,,,,', *["2,,,,,,,,"] * 50, '3,,6" pipe,,,,,,'],
            "a record of over",
        ),
    ],
)
def test_malformed_csv_raises_on_read(spark, tmp_path, monkeypatch, lines, complaint):
    monkeypatch.setattr(split_csv, "MOST_RECORD_BYTES", 200)
    (tmp_path / "drop.csv").write_text("\n".join(lines))
    with pytest.raises(Exception, match=complaint):
        read_listing_seed(spark, str(tmp_path), "csv", task_bytes=0).collect()
