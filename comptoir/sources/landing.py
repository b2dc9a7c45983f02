"""Landed sales lines and the landing folder listing.

Sales arrive as CSV files with a header, every field kept as text. They can be read
straight from the landing folder (``scan_landed_csv``) or from a table that already
holds one row per landed line with its file name (``read_sales_feed``); both give
the same frame: the eight business columns plus ``source_file``.
"""

from __future__ import annotations

import csv
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from comptoir.session import few_listing_tasks

# Business columns of a sales line, in file order.
SALES_COLUMNS = (
    "id_commande",
    "date_commande",
    "client",
    "produit",
    "pays",
    "quantite",
    "prix_unitaire_eur",
    "montant_total_eur",
)

LANDED_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in SALES_COLUMNS])

# An unquoted empty field is a missing value (NULL); a quoted empty field ("") is an
# empty text. Spark's reader maps both to NULL when the null marker is the empty string,
# so the null marker is set to a control character that never occurs in sales files.
CSV_NULL_MARKER = "\u0001"

# Only finished CSV uploads are sales files; '.part' and '.crc' objects are not.
SALES_FILE_SUFFIX = ".csv"

CSV_OPTIONS = {
    "header": True,
    "nullValue": CSV_NULL_MARKER,
    "escape": '"',
    "pathGlobFilter": "*" + SALES_FILE_SUFFIX,
}

# File streams pass over files that are much older than the newest one they have seen.
# Uploads may come late, so every age is taken.
MAX_FILE_AGE = "36500d"


def file_name_of(path: Column | str) -> Column:
    """The part of an object path after its last '/'."""
    path = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(path, r"[^/]*$", 0)


def landed_lines(reader: DataFrameReader | DataStreamReader, folder: str, name_column: str | None = None) -> DataFrame:
    """All-text lines of the ``*.csv`` files of a landing folder, with ``source_file``.

    Quotes are honoured, and an unquoted empty field becomes NULL while a quoted one stays
    an empty text. A file whose header names other columns, or the same ones in another order,
    raises an error; ``scan_landed_csv`` reads such files. ``source_file`` is the file's own
    name or, for a folder that Spark wrote with ``partitionBy(name_column)``, the value of that
    column."""
    schema = T.StructType(LANDED_SCHEMA.fields + ([T.StructField(name_column, T.StringType())] if name_column else []))
    lines = (
        reader.schema(schema)
        .options(**CSV_OPTIONS, enforceSchema=False)
        .csv(folder)
    )
    if name_column:
        lines = lines.filter(F.endswith(F.col(name_column), F.lit(SALES_FILE_SUFFIX)))
    return lines.select(*SALES_COLUMNS, F.col(name_column or "_metadata.file_name").alias("source_file"))


def file_layouts(spark: SparkSession, folder: str, *, recursive: bool = False) -> dict[tuple[str, ...], list[str]]:
    """The column names that the sales files of a folder have in their first lines, each with
    the files that have them. Empty files are left out."""
    with few_listing_tasks(spark):
        lines = spark.read.options(recursiveFileLookup=recursive, pathGlobFilter=CSV_OPTIONS["pathGlobFilter"]).text(folder)
    place = F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place")
    lines = lines.select(F.col("_metadata.file_path").alias("file"), place, "value")
    first = lines.groupBy("file").agg(F.min_by("value", "place").alias("header"))
    by_header = first.groupBy("header").agg(F.collect_list("file").alias("files"))  # names of files, which the driver lists anyway
    layouts: dict[tuple[str, ...], list[str]] = {}
    for header, files in by_header.collect():
        names = next(csv.reader([header.removeprefix("\ufeff").rstrip("\r")]), [])
        if names:
            layouts.setdefault(tuple(name.strip() for name in names), []).extend(map(unquote, files))
    return layouts


def scan_landed_layouts(
    spark: SparkSession, folder: str, *, recursive: bool = False, name_column: str | None = None, line_breaks: bool = False
) -> DataFrame:
    """All sales files of ``folder``, each value under the name that its file's header gives,
    whatever the order of the columns. Every column that any header names is there, and NULL
    for files without it; ``source_file`` is that of ``landed_lines``.

    With ``line_breaks``, quoted fields may hold line breaks; a file is then read by one task.
    Files of one layout are read together, and there are few layouts."""
    base = {} if recursive else {"basePath": folder}
    whole = spark.createDataFrame([], T.StructType([*LANDED_SCHEMA.fields, T.StructField("source_file", T.StringType())]))
    for names, files in file_layouts(spark, folder, recursive=recursive).items():
        schema = T.StructType([T.StructField(n, T.StringType()) for n in (*names, *([name_column] if name_column else []))])
        reader = spark.read.schema(schema).options(**CSV_OPTIONS, **base, enforceSchema=False, multiLine=line_breaks)
        with few_listing_tasks(spark):
            lines = reader.csv(files)
        source = F.col(name_column or "_metadata.file_name").alias("source_file")
        whole = whole.unionByName(lines.select(*[F.col(f"`{n}`") for n in names], source), allowMissingColumns=True)
    columns = [c for c in whole.columns if c != "source_file"]
    return whole.select(*[F.col(f"`{c}`") for c in columns], "source_file")


def scan_landed_csv(
    spark: SparkSession, folder: str, *, recursive: bool = False, name_column: str | None = None
) -> DataFrame:
    """The business columns of every sales file in ``folder``, read by the names in the files'
    headers (see ``scan_landed_layouts``)."""
    lines = scan_landed_layouts(spark, folder, recursive=recursive, name_column=name_column)
    return lines.select(*SALES_COLUMNS, "source_file")


def read_sales_feed(spark: SparkSession, path: str) -> DataFrame:
    """Landed lines kept as a Parquet table (one row per CSV data line)."""
    return spark.read.parquet(path).select(*SALES_COLUMNS, "source_file")


def read_landing_listing(spark: SparkSession, path: str) -> DataFrame:
    """The landing folder listing: ``path``, ``modified_at``, ``size_bytes``, ``file_name``."""
    df = spark.read.parquet(path).select("path", "modified_at", "size_bytes")
    return df.withColumn("file_name", file_name_of("path"))


def csv_listing(listing: DataFrame) -> DataFrame:
    """Listing rows that are finished sales files."""
    return listing.filter(F.col("file_name").endswith(SALES_FILE_SUFFIX))


def landed_sales_lines(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Lines whose file is a listed, finished ``.csv`` upload.

    A left-semi join: the listing grows with the number of files, not with the
    lines, and Spark broadcasts it at run time only when it is small."""
    files = csv_listing(listing).select(F.col("file_name").alias("source_file")).distinct()
    return lines.join(files, "source_file", "left_semi").select(*SALES_COLUMNS, "source_file")
