"""Small helpers shared by the text operations."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from omnibus.sources.store import new_output_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later stages start from files that every executor can reach, so a lost
    executor costs only its own tasks.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def per_text(build: Callable[[], Callable[[bytes], object]], kind: str) -> Callable[[Column], Column]:
    """A column function that applies a Python function to every whole text.

    ``build`` runs once in each worker and returns the function, which gets the
    UTF-8 bytes of a text (a null text: no bytes). The other columns of the row
    stay in the JVM.
    """
    spark_type = DataType.fromDDL(kind)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        f = build()
        for texts in batches:
            yield pa.array([f(x.as_py() or b"") for x in texts], arrow_type)

    return lambda text: apply(text.cast("binary"))


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a row: CRC-32 of the id's decimal text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def hash_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, or all if there are fewer, chosen by the hash of ``key``."""
    n = df.count()
    if n <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000)) < int(1_000_000 * rows / n))


def byte_letters() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: visible Latin-1 signs stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
