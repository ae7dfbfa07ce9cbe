"""Jobs that start from files: the whole landed log, and the published block and place files."""

from __future__ import annotations

from basketflow.plans import catalog
from basketflow.sources import event_log as ev

GOOD = "Emma,12.5,2025-06-02 10:00:00,Austen,1.2.3.4\n"

# Made-up published files with quoted fields and one invalid network.
BLOCKS = """network,geoname_id,registered_country_geoname_id,represented_country_geoname_id,is_anonymous_proxy,is_satellite_provider
"1.2.3.0/24",7,7,,0,0
1.2.3/24,7,7,,0,0
"""
PLACES = '''geoname_id,locale_code,continent_code,continent_name,country_iso_code,country_name,is_in_european_union
7,en,EU,Europe,XX,"Made, ""Up"" Land",0
'''


def landed(tmp_path):
    """A log root with both directory layouts and a file that is still being written."""
    for day, name, text in [
        ("2025/06/02", "a.txt", GOOD + "\n"), ("date_tag=2025-06-03", "b.txt", GOOD * 2), ("2025/06/04", "c.txt", "broken\n"),
        ("2025/06/04", "d.txt.tmp", GOOD),
    ]:
        folder = tmp_path / "events" / day
        folder.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text)
    return str(tmp_path / "events")


def test_root_with_both_layouts_is_read_whole(spark, tmp_path):
    lines = ev.scan_event_log(ev.read_event_log(spark, landed(tmp_path)))
    assert sorted((r.date_tag, r.value) for r in lines.collect()) == [
        ("2025-06-02", ""), ("2025-06-02", GOOD[:-1]), ("2025-06-03", GOOD[:-1]), ("2025-06-03", GOOD[:-1]), ("2025-06-04", "broken"),
    ]


def test_dimensions_load_into_managed_tables_twice(spark, tmp_path):
    (tmp_path / "blocks.csv").write_text(BLOCKS)
    (tmp_path / "places.csv").write_text(PLACES)
    for _ in range(2):
        blocks = catalog.load_geo_dimensions(
            spark, "unused", "csv_blocks", "csv_places", block_files=str(tmp_path / "blocks.csv"), place_files=str(tmp_path / "places.csv")
        )
        assert [(r.network, r.geoname_id, r.prefix_len) for r in blocks.collect()] == [("1.2.3.0/24", 7, 24)]
    assert spark.table("csv_places").first().country_name == 'Made, "Up" Land'
    kind = spark.sql("DESCRIBE EXTENDED csv_blocks").where("col_name = 'Type'").first()
    assert kind.data_type == "MANAGED"
