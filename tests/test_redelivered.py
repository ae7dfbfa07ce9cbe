from __future__ import annotations

from basketflow.plans.event_log import drop_redelivered_batches

# Made-up files: b repeats a in another order, c shares only one line with them, d and e hold empty lines only, f came first.
FILES = {
    "a": (2, ["x", "y", "y", ""]), "b": (3, ["y", "x"]), "c": (4, ["x"]), "d": (5, [""]), "e": (6, ["", ""]),
    "g": (8, ["z"]), "f": (8, ["z", "z"]),
}


def test_later_deliveries_go_whole(spark, tmp_path):
    rows = [(v, f, f"2025-06-02 10:0{t}:00") for f, (t, values) in FILES.items() for v in values]
    lines = spark.createDataFrame(rows, "value string, file_path string, t string")
    lines.selectExpr("value", "file_path", "CAST(t AS TIMESTAMP_NTZ) AS ingest_time").write.parquet(str(tmp_path / "event_lines.parquet"))
    left = drop_redelivered_batches(spark, str(tmp_path), str(tmp_path / "dropped"))
    assert sorted((r.file_path, r.value) for r in left.collect()) == sorted((f, v) for v, f, _ in rows if f not in "bg")
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "dropped")).collect())) == [("b", "a"), ("g", "f")]
    left.write.parquet(str(tmp_path / "again" / "event_lines.parquet"))
    assert drop_redelivered_batches(spark, str(tmp_path / "again")).count() == left.count()
