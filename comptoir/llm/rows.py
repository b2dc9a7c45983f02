"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words are separated by the six ASCII white-space characters; bytes.split() uses the same set.
WHITE = r"\x20\x09-\x0D"


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of one Parquet table of ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").select(*columns)


def field(row: str, name: str) -> Column:
    """A field of a struct column, whatever characters its name holds."""
    return F.col(row).getField(name)


def boxed(df: DataFrame, name: str = "row") -> DataFrame:
    """The whole input row as one struct column, so that columns an operator adds while
    it works can never clash with the caller's."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias(name))


def unboxed(df: DataFrame, columns: list[str], added: dict[str, Column], row: str = "row") -> DataFrame:
    """The caller's columns again, followed by ``added``. An input column named like an
    added one (in any letter case) is replaced by it."""
    taken = {c.lower() for c in added}
    kept = [field(row, c).alias(c) for c in columns if c.lower() not in taken]
    return df.select(*kept, *[v.alias(k) for k, v in added.items()])


def in_batches(
    df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply ``work`` to each task's rows as Arrow batches."""
    return df.mapInArrow(work, schema)


def row_key(key: Column, text: Column) -> tuple[Column, Column]:
    """128 bits that name a row by its key and its text, for joining results back. Rows
    that share both get the same results anyway, and NULLs need no special joins."""
    return F.xxhash64(key), F.xxhash64(text)


def sealed(df: DataFrame, *open_columns: str) -> DataFrame:
    """``open_columns`` next to one struct column ``sealed`` that holds the others, so that
    an operator can add columns of any name; ``unsealed`` takes them out again."""
    others = [field("row", c).alias(c) for c in df.columns if c not in open_columns]
    inner = F.struct(F.lit(0).alias("_"), *others) if others else F.struct(F.lit(0).alias("_"))
    return boxed(df).select(inner.alias("sealed"), *[field("row", c).alias(c) for c in open_columns])


def unsealed(df: DataFrame, columns: list[str], *open_columns: str) -> DataFrame:
    """The columns that ``sealed`` was given, in their order."""
    return df.select(*[F.col(c) if c in open_columns else field("sealed", c).alias(c) for c in columns])
