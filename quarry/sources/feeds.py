"""Article feeds: JSON Lines and XML writers, and readers for appended feeds.

Feeds written by repeated crawler runs are often appended to one file: a JSON
array per run with empty comma-only slots, a CSV whose header repeats at every
run (plus stray malformed lines), or several complete XML documents one after
another. The plain Spark readers either fail on these or silently keep the
junk (repeated headers) or lose data (the second XML document). The readers
here recover exactly the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.sources.paths import path_exists

FEED_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _text_schema(schema: StructType) -> StructType:
    from pyspark.sql.types import StringType, StructField
    return StructType([StructField(f.name, StringType(), True) for f in schema.fields])


def _typed(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the text columns of a recovered feed to ``schema`` (timestamps in the feed format)."""
    cols = []
    for f in schema.fields:
        t = f.dataType.typeName()
        c = F.col(f.name)
        if t in ("timestamp_ntz", "timestamp"):
            c = F.try_to_timestamp(c, F.lit(FEED_TIME_FORMAT)).cast(f.dataType)
        elif t != "string":
            c = c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_json_lines(df: DataFrame, path: str, mode: str = "append") -> None:
    """One JSON object per line; NULL fields are written as null."""
    (df.write.mode(mode).option("ignoreNullFields", False)
       .option("timestampNTZFormat", FEED_TIME_FORMAT).option("timestampFormat", FEED_TIME_FORMAT).json(path))


def read_json_feed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines or appended JSON-array runs; a missing folder reads as empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return read_appended_json(spark, path, schema)


def write_xml_feed(df: DataFrame, path: str, mode: str = "append") -> None:
    """An ``<items><item>...</item></items>`` document per part file."""
    (df.write.mode(mode).format("xml").option("rootTag", "items").option("rowTag", "item")
       .option("timestampNTZFormat", FEED_TIME_FORMAT).option("timestampFormat", FEED_TIME_FORMAT).save(path))


def read_appended_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Records of JSON feeds holding appended arrays and comma-only slots, one object per line."""
    lines = spark.read.text(path).select(F.regexp_replace("value", r"(?U)^\s+|\s+$", "").alias("line"))
    objects = lines.where(~F.col("line").isin("", "[", "]", ",")) \
        .select(F.regexp_replace("line", r",$", "").alias("line"))
    parsed = objects.select(F.from_json("line", _text_schema(schema)).alias("r")).select("r.*")
    return _typed(parsed, schema)


def read_appended_csv(spark: SparkSession, path: str, schema: StructType, header: list[str] | None = None) -> DataFrame:
    """Records of CSV feeds with repeated header lines and malformed lines of another width.

    ``header`` gives the file's column order (default: the schema's). Quoted fields may hold separators, quotes and line breaks; blanks inside
    fields are kept.
    """
    from pyspark.sql.types import StringType, StructField
    names = list(header or [f.name for f in schema.fields])
    raw_schema = StructType([StructField(n, StringType(), True) for n in names]
                            + [StructField("_corrupt", StringType(), True)])
    raw = (spark.read.schema(raw_schema).option("header", False).option("multiLine", True)
           .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", "_corrupt")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("enforceSchema", True).csv(path))
    is_header = None
    for h in names:
        t = F.col(h) == h
        is_header = t if is_header is None else is_header & t
    good = raw.where(F.col("_corrupt").isNull() & ~F.coalesce(is_header, F.lit(False)))
    return _typed(good.drop("_corrupt"), schema)


def read_appended_xml(spark: SparkSession, path: str, schema: StructType, row_tag: str = "item") -> DataFrame:
    """Records of every ``row_tag`` element in files holding several XML documents.

    Files are cut where such an element begins, so that many tasks can read one large file. An element that a broken
    run left without its end is dropped.
    """
    parts = spark.read.option("lineSep", f"<{row_tag}").text(path)
    rest = F.regexp_extract("value", rf"(?s)^(?:\s[^>]*)?>.*?</{row_tag}>", 0)
    items = parts.select(rest.alias("rest")).where("rest <> ''").select(F.concat(F.lit(f"<{row_tag}"), "rest").alias("item"))
    parsed = items.select(F.from_xml("item", _text_schema(schema),
                                     {"rowTag": row_tag, "ignoreSurroundingSpaces": "false"}).alias("r"))
    return _typed(parsed.select("r.*"), schema)


def read_appended_feed(spark: SparkSession, path: str, fmt: str, schema: StructType, **options) -> DataFrame:
    """Dispatch to the reader for ``fmt`` (``json``, ``csv`` or ``xml``)."""
    readers = {"json": read_appended_json, "csv": read_appended_csv, "xml": read_appended_xml}
    return readers[fmt](spark, path, schema, **options)
