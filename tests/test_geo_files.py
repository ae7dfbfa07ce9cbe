"""Reading the CSV block and place files: quoted commas, doubled quotes, empty fields."""

from __future__ import annotations

from basketflow.operators import geo
from basketflow.sources.geo_files import read_country_blocks, read_country_locations

# Made-up block and place files in the published column layout.
BLOCKS = """network,geoname_id,registered_country_geoname_id,represented_country_geoname_id,is_anonymous_proxy,is_satellite_provider
10.0.0.0/8,1,1,,0,0
10.1.0.0/16,2,2,,0,0
214.0.0.0/7,4,4,,0,0
192.0.2.0/24,3,3,,0,0
147.203.120.0/24,,6252001,,1,0
198.51.100.0/24,99,99,,0,0
"""
PLACES = "\n".join(
    [
        "geoname_id,locale_code,continent_code,continent_name,country_iso_code,country_name,is_in_european_union",
        "1,en,EU,Europe,AA,Alpha,1",
        '2,en,NA,"North America",BB,"Beta, Republic of",0',
        "3,en,EU,Europe,,,0",
        '4,en,AF,Africa,NA,"Gamma ""G""",0',
    ]
) + "\n"


def test_csv_dimensions_and_country_match(spark, tmp_path):
    (tmp_path / "blocks.csv").write_text(BLOCKS, encoding="utf-8")
    (tmp_path / "places.csv").write_text(PLACES, encoding="utf-8")
    blocks = read_country_blocks(spark, str(tmp_path / "blocks.csv"))
    places = read_country_locations(spark, str(tmp_path / "places.csv"))
    assert blocks.count() == 6
    rows = {r["geoname_id"]: r for r in places.collect()}
    assert rows[2]["country_name"] == "Beta, Republic of"
    assert rows[4]["country_name"] == 'Gamma "G"'
    assert rows[3]["country_name"] is None
    proxy = [r for r in blocks.collect() if r["network"] == "147.203.120.0/24"][0]
    assert proxy["geoname_id"] is None and proxy["registered_country_geoname_id"] == 6252001
    purchases = spark.createDataFrame(
        [("a", "10.0.0.1"), ("b", "10.1.2.3"), ("c", "215.0.0.1"), ("d", "192.0.2.1"), ("e", "147.203.120.5")],
        "product_name STRING, client_ip STRING",
    )
    all_matches = sorted((r["product_name"], r["country_name"]) for r in geo.match_countries(purchases, blocks, places).collect())
    assert all_matches == [("a", "Alpha"), ("b", "Alpha"), ("b", "Beta, Republic of"), ("c", 'Gamma "G"')]
    longest = {r["product_name"]: r["country_name"] for r in geo.lookup_country(purchases, blocks, places).collect()}
    assert longest == {"a": "Alpha", "b": "Beta, Republic of", "c": 'Gamma "G"', "d": None, "e": None}


def test_spend_on_dirty_lines_under_both_rules(spark, tmp_path):
    from decimal import Decimal

    from pyspark.sql import functions as F

    from basketflow.sources import event_log as ev
    from tests.test_event_log import DIRTY, PATH

    (tmp_path / "blocks.csv").write_text(BLOCKS, encoding="utf-8")
    (tmp_path / "places.csv").write_text(PLACES, encoding="utf-8")
    blocks = read_country_blocks(spark, str(tmp_path / "blocks.csv"))
    places = read_country_locations(spark, str(tmp_path / "places.csv"))
    lines = spark.createDataFrame([(v, PATH) for v in DIRTY], "value STRING, file_path STRING")
    purchases = ev.drop_malformed(lines)
    every = {
        r[0]: r[1]
        for r in geo.match_countries(purchases, blocks, places).groupBy("country_name").agg(F.sum("product_price")).collect()
    }
    assert every == {"Alpha": Decimal("199.75"), "Beta, Republic of": Decimal("99.50"), 'Gamma "G"': Decimal("7.00")}
    longest = {
        r[0]: r[1]
        for r in geo.lookup_country(purchases, blocks, places).where("country_name IS NOT NULL")
        .groupBy("country_name").agg(F.sum("product_price")).collect()
    }
    assert longest == {"Alpha": Decimal("100.25"), "Beta, Republic of": Decimal("99.50"), 'Gamma "G"': Decimal("7.00")}
