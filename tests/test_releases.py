"""Importing a release line by line, and what it would move between countries."""

from __future__ import annotations

from decimal import Decimal

import pytest

from basketflow.plans.releases import country_moves, import_geo_release
from basketflow.sources.geo_release import numbered_lines, release_blocks, release_places

# Made-up release files; the comments say what is wrong with a line.
BLOCKS = [
    "network,geoname_id,registered_country_geoname_id,represented_country_geoname_id,is_anonymous_proxy,is_satellite_provider",
    "10.0.0.0/8,1,1,,0,0",
    '"11.0.0.0/8","2",,"",0,1',
    "",
    "12.0.0.0/8,1,1,,0",  # a field too few
    "13.0.0.0/8,1,1,,0,0,",  # a field too many
    '"14.0.0.0/8,1,1,,0,0',  # quote never closed
    '"15.0.0.0/8"x,1,1,,0,0',  # text after the quote
    ",1,1,,0,0",  # no network
    "16.0.0.0/8,1x,1,,0,0",  # not a number
    "17.0.0.0/8,1,1,,300,0",  # too large for a flag
    "18.0.0.0/8,-1,1,,0,0",  # a sign
    "not a network,9,,,,",
    "10.0.0.0/8,2,1,,0,0",  # corrects the second line
]
PLACES = [
    "geoname_id,locale_code,continent_code,continent_name,country_iso_code,country_name,is_in_european_union",
    "1,en,EU,Europe,AA,Alpha ,1",
    '2,en,EU,Europe,BB,"Beta, the ""Old""",0',
    "three,en,EU,Europe,CC,Gamma,0",
]


@pytest.fixture
def files(tmp_path):
    for name, lines in {"blocks.csv": BLOCKS, "places.csv": PLACES}.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(tmp_path / "blocks.csv"), str(tmp_path / "places.csv")


def test_good_lines_load_and_damaged_ones_are_named(spark, files, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS release_test")
    for attempt in ("first", "again"):
        rejects = str(tmp_path / attempt)
        got = import_geo_release(spark, *files, "release_test.blocks", "release_test.places", rejects)
        assert sorted(tuple(r) for r in got.collect()) == [
            ("10.0.0.0/8", 2, 1, None, 0, 0, "BB", 'Beta, the "Old"'),
            ("11.0.0.0/8", 2, None, None, 0, 1, "BB", 'Beta, the "Old"'),
            ("not a network", 9, None, None, None, None, None, None),
        ]
        bad = spark.read.parquet(rejects).collect()
        assert sorted((r["file_name"].rsplit("/", 1)[1], r["line_no"]) for r in bad) == [
            *(("blocks.csv", n) for n in range(5, 13)), ("places.csv", 4)
        ]


def test_line_numbers_hold_when_a_file_is_read_in_blocks(spark, tmp_path):
    (tmp_path / "long.txt").write_text("".join(f"{i}\n" for i in range(1, 20_001)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        lines = numbered_lines(spark, str(tmp_path / "long.txt"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert lines.count() == 20_000 and lines.where("value != CAST(line_no AS STRING)").isEmpty()


def test_moves_between_countries(spark, files):
    new = release_blocks(numbered_lines(spark, files[0])), release_places(numbered_lines(spark, files[1]))
    old = new[0].where("network = '10.0.0.0/8'").selectExpr("network", "1L AS geoname_id"), new[1]
    purchases = spark.createDataFrame(
        [("10.0.0.1", Decimal("1.50")), ("10.0.0.1", Decimal("1.50")), ("11.0.0.1", Decimal("2.00")), ("9.9.9.9", Decimal("4.00"))],
        "client_ip STRING, product_price DECIMAL(18,2)",
    )
    beta = 'Beta, the "Old"'
    assert {tuple(r) for r in country_moves(purchases, old, new).collect()} == {
        ("Alpha ", beta, 2, Decimal("3.00")), (None, beta, 1, Decimal("2.00"))
    }
    assert country_moves(purchases, new, new).isEmpty()
