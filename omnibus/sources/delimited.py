"""Delimited text export and import (';' separated, Latin-1, decimal comma)."""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructType

LATIN_1 = "ISO-8859-1"
# What the reader puts for a quoted empty field, to tell it from a null; a private character that Latin-1 lacks.
EMPTY = "\ue000"


def with_decimal_comma(df: DataFrame) -> DataFrame:
    """Floating-point columns as text with ',' as the decimal mark."""
    return df.select(*[
        F.translate(F.col(f.name).cast("string"), ".", ",").alias(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType)) else F.col(f.name)
        for f in df.schema.fields
    ])


def write_delimited(df: DataFrame, path: str, sep: str = ";", decimal_comma: bool = True,
                    encoding: str = LATIN_1) -> None:
    """Write ``df`` as a folder of delimited text files with a header row.

    A null is an empty field and an empty string a quoted one; blanks around a
    value stay and quotes within one are doubled. The write runs in parallel, one file per partition.
    """
    out = with_decimal_comma(df) if decimal_comma else df
    (out.write.mode("overwrite")
        .option("header", True).option("sep", sep).option("encoding", encoding)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .csv(path))


def read_delimited(spark: SparkSession, path: str, schema=None, sep: str = ";",
                   encoding: str = LATIN_1) -> DataFrame:
    """Read a folder of delimited text files written with a header row.

    Without ``schema`` every column is read as text. Line breaks within quotes
    belong to the value; a quoted empty field is an empty string and a bare one null.
    """
    r = (spark.read.option("header", True).option("sep", sep).option("multiLine", True).option("emptyValue", EMPTY)
         .option("encoding", encoding).option("enforceSchema", False).option("escape", '"'))
    if schema is not None:
        r = r.schema(schema)
    table = r.csv(path)
    return table.select(*[
        F.when(F.col(f"`{f.name}`") != EMPTY, F.col(f"`{f.name}`")).when(F.col(f"`{f.name}`") == EMPTY, "").alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`") for f in table.schema])


def read_by_name(spark: SparkSession, path: str, schema: StructType, sep: str = ";",
                 encoding: str = LATIN_1) -> DataFrame:
    """All delimited files below ``path`` as one table, united by column name.

    Files may list the columns of ``schema`` in any order and lack some, which
    are null in their rows; other columns are left out. An empty text is null.
    Files with the same header line are read together. A missing folder is an
    error; one without files gives an empty table.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("at"), "value")
    headers = lines.where("start = 0").groupBy("file").agg(F.min_by("value", "at").alias("header"))
    alike = headers.groupBy("header").agg(F.collect_list("file").alias("files")).collect()  # file names only
    parts = []
    for r in alike:
        part = (spark.read.option("header", True).option("sep", sep).option("encoding", encoding)
                .option("multiLine", True).option("escape", '"').csv([unquote(f) for f in r.files]))
        parts.append(part.select(*[c for c in schema.names if c in part.columns]))
    table = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts, spark.createDataFrame([], StructType()))
    return table.select(*[
        (F.nullif(F.col(f.name), F.lit("")) if f.name in table.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields])


def merge_folder(spark: SparkSession, path: str, schema: StructType, out: str) -> DataFrame:
    """Write the files below ``path``, united by column name, as delimited text to ``out``; return the table."""
    table = read_by_name(spark, path, schema)
    write_delimited(table, out)
    return table
