"""The 17-line edge-case sales file, read through the CSV scan and carried to gold."""

import os

import pytest
from pyspark.sql import functions as F

from comptoir.operators.quality import failed_rules
from comptoir.plans.bronze import bronze_sales
from comptoir.plans.quality import gold_checks, silver_checks
from comptoir.plans.reports import top_clients
from comptoir.plans.silver import silver_sales
from comptoir.plans.star import dim_client, dim_date, dim_product, fact_sales
from comptoir.sources.landing import scan_landed_csv

# Invented sales lines covering padding, price-band bounds, repeats, bad values.
EDGE_LINES = """id_commande,date_commande,client,produit,pays,quantite,prix_unitaire_eur,montant_total_eur
A01,2024-01-15, Alba , Cable , france ,2,49.99,99.98
A02,2024-03-31,Alba,Cable,suisse,1,50.00,45.00
A03,2024-04-01,Brio,Screen,italie,3,499.99,1499.97
A04,2024-12-30,Brio,Server,italie,1,500.00,500.00
A04,2024-12-30,Brio,Server,italie,1,500.00,500.00
A05,2021-01-01,Cora,Screen,espagne,3.7,100.00,300.00
A06,2024-05-02,Cora,Cable,espagne,0,10.00,0.00
A06,2024-05-02,Cora,Cable,espagne,4,10.00,40.00
,2024-05-03,Alba,Cable,france,1,10.00,10.00
A07,2024-05-04,Alba,Cable,france,abc,10.00,10.00
A08,2024-05-05,Alba,Cable,france,1,-5.00,5.00
A09,2024-05-06,Alba,Cable,france,1,n/a,5.00
B01,2024-02-30,Alba,Cable,france,1,10.00,10.00
B02,2024-06-01,,Cable,france,1,10.00,10.00
B03,2024-06-02,Brio,,italie,1,10.00,10.00
B04,2024-06-03,Cora,Cable,espagne,1,10.00,-10.00
B05,2024-06-04,Dune,Cable,france,1,10.00,n/a
"""


def _landing(folder, n_lines):
    os.makedirs(folder, exist_ok=True)
    lines = EDGE_LINES.splitlines()
    with open(os.path.join(folder, "ventes_edge.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines[: n_lines + 1]) + "\n")
    with open(os.path.join(folder, "ventes_edge.csv.part"), "w", encoding="utf-8") as f:
        f.write("not,a,finished,upload\n")
    return folder


@pytest.fixture()
def star(spark, scratch_dir):
    def build(n_lines):
        folder = _landing(os.path.join(scratch_dir, f"landing{n_lines}"), n_lines)
        silver = silver_sales(bronze_sales(scan_landed_csv(spark, folder)))
        clients, products = dim_client(silver), dim_product(silver)
        return silver, clients, products, dim_date(silver), fact_sales(silver, clients, products)

    return build


def test_scan_reads_csv_only_with_file_name(spark, scratch_dir):
    folder = _landing(os.path.join(scratch_dir, "scan"), 17)
    lines = scan_landed_csv(spark, folder)
    assert lines.count() == 17
    assert {r.source_file for r in lines.select("source_file").distinct().collect()} == {"ventes_edge.csv"}
    # an empty field is NULL, padding is kept in bronze
    first = lines.filter(F.col("id_commande") == "A01").first()
    assert first.client == " Alba "
    assert lines.filter(F.col("id_commande").isNull()).count() == 1


def test_first_twelve_lines(star):
    silver, clients, products, days, fact = star(12)
    assert silver.count() == 6
    got = [(r.sk_client, r.client, r.pays) for r in clients.orderBy("sk_client").collect()]
    assert got == [(1, "Alba", "SUISSE"), (2, "Brio", "ITALIE"), (3, "Cora", "ESPAGNE")]
    got = [(r.sk_produit, r.produit, r.segment_prix) for r in products.orderBy("sk_produit").collect()]
    assert got == [(1, "Cable", "Petit prix"), (2, "Screen", "Milieu de gamme"), (3, "Server", "Premium")]
    ranked = [(r.client, r.nb_commandes, r.chiffre_affaires) for r in top_clients(fact, clients).collect()]
    assert ranked == [("Brio", 2, 1999.97), ("Cora", 2, 340.0), ("Alba", 2, 144.98)]
    assert failed_rules(silver_checks(silver), gold_checks(fact)).count() == 0


def test_all_seventeen_lines(star):
    silver, clients, products, days, fact = star(17)
    assert silver.count() == 11
    rows = {r.id_commande: r for r in silver.collect()}
    assert rows["A01"].client == "Alba" and rows["A01"].pays == "FRANCE" and rows["A01"].segment_prix == "Petit prix"
    assert rows["A01"].montant_brut == 99.98
    assert rows["A02"].segment_prix == "Milieu de gamme" and rows["A02"].montant_brut == 50.0
    assert rows["A04"].segment_prix == "Premium"
    assert rows["A05"].quantite == 3
    assert rows["A06"].quantite == 4
    assert rows["B01"].date_commande is None
    assert rows["B02"].client is None and rows["B03"].produit is None
    assert rows["B05"].montant_total_eur is None
    got = [(r.sk_client, r.client, r.pays) for r in clients.orderBy("sk_client").collect()]
    assert got == [(1, None, "FRANCE"), (2, "Alba", "SUISSE"), (3, "Brio", "ITALIE"), (4, "Cora", "ESPAGNE"), (5, "Dune", "FRANCE")]
    first_product = products.orderBy("sk_produit").first()
    assert (first_product.sk_produit, first_product.produit, first_product.segment_prix) == (1, None, "Petit prix")
    ranked = [(r.client, r.nb_commandes, r.chiffre_affaires) for r in top_clients(fact, clients).collect()]
    assert ranked == [("Brio", 3, 2009.97), ("Cora", 3, 330.0), ("Alba", 3, 154.98), ("Dune", 1, None)]
    # calendar year versus ISO week around New Year
    parts = {r.date_commande.isoformat(): (r.annee, r.semaine) for r in days.collect() if r.date_commande}
    assert parts["2024-12-30"] == (2024, 1)
    assert parts["2021-01-01"] == (2021, 53)
    failed = failed_rules(silver_checks(silver), gold_checks(fact)).collect()
    assert len(failed) == 7
    assert all(r.observed == 1 for r in failed)
    passed_silver = {(r.rule, r.column_name) for r in silver_checks(silver).collect() if r.passed}
    assert passed_silver == {("not_null", "id_commande"), ("unique", "id_commande"), ("min_rows", None)}
