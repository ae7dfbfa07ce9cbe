"""A published release of network blocks and places, read line by line.

The plain CSV reader cannot say which line of which file was damaged, and it
turns a value that does not fit into NULL. Here every line keeps its file name
and number, and a damaged one is set aside with both.

Fields are separated by commas. A field that opens with a double quote ends
at the closing quote and writes a quote inside as two; any other text stands
for itself. An empty field is NULL. Line 1 of each file is its header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from basketflow.session import new_work_dir
from basketflow.sources.tables import GEO_BLOCKS, GEO_PLACES, SCHEMAS

_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|)'


def numbered_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of text files as (file_name, line_no, value), numbered from 1 in each file.

    Large files are read in blocks by several tasks. Row ids rise within a
    block, so a line's number is its place in the block plus the lines of the
    blocks before. The blocks are cut once: the rows are stored before they are counted.
    """
    stored = new_work_dir(spark, "release-lines")
    spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"),
        "value",
    ).write.parquet(stored)
    lines = spark.read.parquet(stored)
    blocks = lines.groupBy("file_name", "block").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = blocks.select("file_name", F.col("block").alias("b"), F.col("n").alias("m"))
    starts = (
        blocks.join(earlier, "file_name")
        .groupBy("file_name", "block", "first")
        .agg(F.coalesce(F.sum(F.when(F.col("b") < F.col("block"), F.col("m"))), F.lit(0)).alias("before"))
    )
    return lines.join(starts, ["file_name", "block"]).select(
        "file_name", (F.col("before") + F.col("id") - F.col("first") + 1).alias("line_no"), "value"
    )


def _text(field: Column) -> Column:
    inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(field.startswith('"'), inner).otherwise(field), F.lit(""))


def _parsed(lines: DataFrame, schema: StructType) -> DataFrame:
    """Non-empty lines below the header, with a typed ``row`` that is NULL for a damaged line."""
    n = len(schema)
    whole = F.col("value").rlike(rf"\A{_FIELD}(?:,{_FIELD}){{{n - 1}}}\z")
    fields = F.regexp_extract_all(F.concat(F.lit(","), "value"), F.lit(f",({_FIELD})"), 1)
    texts = lines.where("line_no > 1 AND value != ''").select(
        "file_name", "line_no", "value", F.when(whole, F.transform(fields, _text)).alias("_texts")
    )
    good = F.get("_texts", F.lit(0)).isNotNull()
    typed = []
    for i, field in enumerate(schema):
        text = F.get("_texts", F.lit(i))
        value = text
        if field.dataType != StringType():
            value = text.try_cast(field.dataType)
            good = good & (text.isNull() | (text.rlike(r"\A[0-9]+\z") & value.isNotNull()))
        typed.append(value.alias(field.name))
    return texts.select("file_name", "line_no", "value", F.when(good, F.struct(*typed)).alias("row"))


def _latest(lines: DataFrame, table: str) -> DataFrame:
    schema = StructType.fromDDL(SCHEMAS[table])
    good = _parsed(lines, schema).where("row IS NOT NULL")
    newest = good.groupBy(F.col("row")[schema[0].name]).agg(F.max_by("row", "line_no").alias("row"))
    return newest.select("row.*")


def release_blocks(lines: DataFrame) -> DataFrame:
    """One row per network text of a block file; of a network listed again, the last line counts."""
    return _latest(lines, GEO_BLOCKS)


def release_places(lines: DataFrame) -> DataFrame:
    """One row per place of a place file; of a place listed again, the last line counts."""
    return _latest(lines, GEO_PLACES)


def damaged_lines(block_lines: DataFrame, place_lines: DataFrame) -> DataFrame:
    """Lines of either file that cannot be loaded: file_name, line_no and value."""
    blocks = _parsed(block_lines, StructType.fromDDL(SCHEMAS[GEO_BLOCKS]))
    places = _parsed(place_lines, StructType.fromDDL(SCHEMAS[GEO_PLACES]))
    return blocks.where("row IS NULL").drop("row").unionByName(places.where("row IS NULL").drop("row"))
