"""Lines in French notation come back into silver, and no line gets lost between the tables."""

import datetime as dt

from comptoir.plans.bronze import bronze_sales
from comptoir.plans.repair import repair_french_lines
from comptoir.plans.silver import quarantine_lines, silver_sales
from comptoir.sources.catalog import create_layers, fresh_layers, sink_overwrite
from comptoir.sources.landing import SALES_COLUMNS

# Invented lines: id, date, customer, product, country, quantity, price, total, file
LINES = [
    ("A", "2024-01-02", "Alba", "Cable", "france", "1", "12,50", "12,50", "f2.csv"),  # recovered
    ("B", "05/01/2024", "Brio", "Cable", "france", "2", "10.00", "20,00", "f1.csv"),  # corrected
    ("C", "2024-01-03", "Cora", "Cable", "france", "1", "9.00", "9.00", "f2.csv"),  # displaced by its repaired copy
    ("C", "2024-01-01", "Cora", "Cable", "france", "1", "8,00", "8.00", "f1.csv"),
    ("D", "2024-01-03", "Dune", "Cable", "france", "1", "9.00", "9.00", "f2.csv"),  # same values from an earlier file
    ("D", "2024-01-03", "Dune", "Cable", "france", "1", "9,00", "9.00", "f1.csv"),
    ("E", "31/02/2024", "Eole", "Cable", "france", "1", "9.00", "9.00", "f1.csv"),  # no such day
    ("F", "2024-01-03", "Fado", "Cable", "france", "0", "9,00", "9.00", "f1.csv"),  # still no quantity
    (None, "2024-01-03", "Gala", "Cable", "france", "1", "9,00", "9.00", "f1.csv"),
    ("", "2024-01-03", "Gala", "Cable", "france", "1", "9,00", "9.00", "f1.csv"),
    ("H", "2024-01-03", "Hugo", "Cable", "france", "1", "1.234,00", "9.00", "f1.csv"),
    ("I", None, None, None, None, "1", "9.00", None, "f1.csv"),
]
SCHEMA = ", ".join(f"{c} string" for c in (*SALES_COLUMNS, "source_file"))


def _layers(spark, rows):
    lines, layers = spark.createDataFrame(rows, SCHEMA), fresh_layers("repair")
    create_layers(spark, layers)
    sink_overwrite(bronze_sales(lines), layers.table("bronze", "ventes_raw"))
    sink_overwrite(silver_sales(bronze_sales(lines)), layers.table("silver", "ventes_clean"))
    sink_overwrite(quarantine_lines(lines), layers.table("bronze", "ventes_quarantine"))
    return layers


def _refused(spark, layers):
    rows = spark.table(layers.table("bronze", "ventes_quarantine")).collect()
    return sorted((r.id_commande or "", r.source_file, r.prix_unitaire_eur, r.reason) for r in rows)


def test_repaired_lines_move_between_the_tables(spark):
    layers = _layers(spark, LINES)
    changes = {r.id_commande: r for r in repair_french_lines(spark, layers).collect()}
    assert {k: (r.outcome, r.previous_total_eur, r.montant_total_eur) for k, r in changes.items()} == {
        "A": ("recovered", None, 12.5), "B": ("corrected", None, 20.0), "C": ("corrected", 9.0, 8.0),
    }
    assert changes["B"].date_commande == dt.date(2024, 1, 5)
    silver = {r.id_commande: r for r in spark.table(layers.table("silver", "ventes_clean")).collect()}
    assert sorted(silver) == ["A", "B", "C", "D", "E", "I"]
    assert silver["D"]._source_file == "f1.csv" and silver["E"].date_commande is None
    refused = _refused(spark, layers)
    assert refused == [
        ("", "f1.csv", "9,00", "missing_id"), ("", "f1.csv", "9,00", "missing_id"), ("C", "f2.csv", "9.00", "duplicate_id"),
        ("D", "f2.csv", "9.00", "duplicate_id"), ("F", "f1.csv", "9,00", "bad_quantity"), ("H", "f1.csv", "1.234,00", "bad_price"),
    ]
    assert len(refused) + len(silver) == len(LINES)
    assert repair_french_lines(spark, layers).count() == 0  # a second repair finds nothing
    assert _refused(spark, layers) == refused


def test_a_feed_without_french_notation_stays_as_it_is(spark):
    layers = _layers(spark, [row for row in LINES if row[0] in ("I",)])
    assert repair_french_lines(spark, layers).count() == 0
    assert spark.table(layers.table("silver", "ventes_clean")).count() == 1
