"""A key holding a large share of the rows: results stay whole and exact."""

from pyspark.sql import functions as F

from comptoir.plans import silver as silver_plans
from comptoir.plans.bronze import bronze_sales
from comptoir.plans.silver import quarantine_lines, silver_sales

COLUMNS = "id_commande string, date_commande string, client string, produit string, pays string, " \
          "quantite string, prix_unitaire_eur string, montant_total_eur string, source_file string"


def test_hot_line_and_hot_id(spark):
    # invented lines: one exact line repeated 250,000 times, one id in 5,000 versions
    repeated = spark.range(250_000).select(
        F.lit("HOT-1").alias("id_commande"), F.lit("2024-01-02").alias("date_commande"), F.lit("Groupe A").alias("client"),
        F.lit("Cable").alias("produit"), F.lit("france").alias("pays"), F.lit("1").alias("quantite"),
        F.lit("10.00").alias("prix_unitaire_eur"), F.lit("10.00").alias("montant_total_eur"), F.lit("f1.csv").alias("source_file"),
    )
    versions = spark.range(5_000).select(
        F.lit("HOT-2").alias("id_commande"), F.lit("2024-01-03").alias("date_commande"), F.lit("Groupe A").alias("client"),
        F.lit("Cable").alias("produit"), F.lit("france").alias("pays"), (F.col("id") % 7 + 1).cast("string").alias("quantite"),
        F.format_string("%d.00", F.col("id") + 1).alias("prix_unitaire_eur"), F.lit("5.00").alias("montant_total_eur"),
        F.lit("f2.csv").alias("source_file"),
    )
    other = spark.createDataFrame([("A1", "2024-01-01", "B", "C", "fr", "1", "1.00", "1.00", "f1.csv")], COLUMNS)
    lines = repeated.unionByName(versions).unionByName(other)
    silver = {r.id_commande: r for r in silver_sales(bronze_sales(lines)).collect()}
    assert set(silver) == {"HOT-1", "HOT-2", "A1"}
    assert silver["HOT-2"].quantite == 1 and silver["HOT-2"].prix_unitaire_eur == 1.0
    refused = quarantine_lines(lines).groupBy("id_commande", "reason").count().collect()
    got = {(r.id_commande, r.reason): r["count"] for r in refused}
    assert got == {("HOT-1", "duplicate_id"): 249_999, ("HOT-2", "duplicate_id"): 4_999}


def test_only_lines_of_repeated_ids_are_compared(spark, monkeypatch):
    # invented lines: 20 valid orders, of which A3 comes twice and A4 twice in the same words, and two refused lines
    rows = [(f"A{n}", "2024-01-01", "B", "C", "fr", "1", "1.00", "1.00", "f1.csv") for n in range(20)]
    rows += [("A3", "2024-01-02", "B", "C", "fr", "1", "1.00", "1.00", "f2.csv"), rows[4]]
    rows += [(None, *rows[0][1:]), ("A5", *rows[0][1:5], "x", "1.00", "1.00", "f1.csv")]
    written = []

    def noted(df, write=silver_plans.materialize):
        written.append(write(df))
        return written[-1]

    monkeypatch.setattr(silver_plans, "materialize", noted)
    refused = sorted((r.id_commande or "", r.source_file, r.reason) for r in quarantine_lines(spark.createDataFrame(rows, COLUMNS)).collect())
    assert refused == [("", "f1.csv", "missing_id"), ("A3", "f2.csv", "duplicate_id"), ("A4", "f1.csv", "duplicate_id"), ("A5", "f1.csv", "bad_quantity")]
    compared = [df for df in written if "_copies" in df.columns]
    assert sorted(r.id_commande for df in compared for r in df.collect()) == ["A3", "A3", "A4"]
