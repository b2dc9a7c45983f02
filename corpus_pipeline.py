"""From raw documents to packed training sequences.

Documents that fail the quality rules go first, then exact copies, then near copies;
secrets in what is left are masked, and the texts are packed into sequences of token ids.
Every stage takes the table its predecessor wrote and works on all of it. All but the last
return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm import exact_copies, near_copies, packing, quality_rules, secret_spans
from comptoir.llm.rows import sealed, unsealed
from comptoir.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with cutoffs certified on ``labels``."""
    return quality_rules.good_documents(docs, quality_rules.quality_labels(spark, data_dir))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with equal texts, the one with the smallest ``doc_id``."""
    marked = exact_copies.mark_copies(sealed(docs, "doc_id", "text"))
    return unsealed(marked.filter("kept"), docs.columns, "doc_id", "text")


def keep_one_version(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents linked by near-equal fingerprints, the one with the smallest
    ``doc_id``. Documents without an id are dropped only for one that has an id."""
    groups = near_copies.near_copy_groups(docs, shingle=3, radius=2)
    first = groups.filter(F.col("id").eqNullSafe(F.col("component"))).select(F.col("id").alias("kept_id"))
    return docs.join(first, docs["doc_id"].eqNullSafe(first["kept_id"]), "left_semi")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with their secrets masked and ``n_chars`` counted again where that
    changed a text."""
    open_ = [c for c in ("text", "n_chars") if c in docs.columns]
    found = secret_spans.with_secrets(sealed(docs, *open_))
    changed = F.size("secrets") > 0
    clean = found.withColumn("text", secret_spans.masked(F.col("text"), F.col("secrets")))
    if "n_chars" in open_:
        clean = clean.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return unsealed(clean, docs.columns, *open_)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every piece of a document and its place in the sequences."""
    return packing.pack(packing.token_pieces(docs.select("doc_id", "text")))


STAGES = [
    ("quality rules", keep_good),
    ("exact copies", keep_one_copy),
    ("near copies", keep_one_version),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
