"""Queries without an SQL statement, checked against brute force or their stated bounds."""

import math

import pyarrow as pa
from pyspark.sql import functions as F

from comptoir.plans.approx import distinct_clients_monthly, revenue_quantiles, top_products_by_lines
from comptoir.plans.clients import entity_resolution, name_variants
from comptoir.plans.context import SalesRun
from comptoir.plans.forecast import linear_forecast
from tests.conftest import data_dir


def _levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _brute_clusters(names, key):
    keys = {n: key(n) for n in names}
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    ns = sorted(names)
    for i, a in enumerate(ns):
        for b in ns[i + 1:]:
            ka, kb = keys[a], keys[b]
            if ka == kb or (len(ka) >= 8 and len(kb) >= 8 and _levenshtein(ka, kb) == 1):
                parent[find(a)] = find(b)
    groups = {}
    for n in ns:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_entity_resolution_matches_brute_force(spark):
    # made-up customer names: case and spacing variants, one-edit typos, short names
    names = ["Maison Dupont", "maison  dupont", "Maison Dupond", "MAISON DUPONDS", "Atelier Nord", "Atelier Nord ",
             "Atelier Sud", "Cafe", "Cafes", "Garage Lenoir SA", "Garage Lenoir SAS", "Garage Lenoir", "\tGarage lenoir",
             "Brasserie du Port", "Brasserie du Pont", "Brasserie du Ponts", "Zeta"]
    silver = spark.createDataFrame([(n,) for n in names], "client string")
    got = {r.client: (r.cluster_id, r.cluster_size) for r in entity_resolution(silver).collect()}

    def key(n):
        return " ".join(n.split()).lower()

    assert got == _brute_clusters(names, key)


def test_name_variants_ignore_case_and_spacing(spark):
    silver = spark.createDataFrame([("A  b",), ("a b",), (" A B",), ("c",)], "client string")
    rows = name_variants(silver).collect()
    assert len(rows) == 1 and rows[0].name_key == "a b" and rows[0].n_variants == 3


def test_approximations_within_bounds(spark):
    silver = SalesRun(spark, data_dir("sf0.01")).silver
    exact = {(r.annee, r.mois): r.n for r in silver.filter(F.col("client").isNotNull() & F.col("date_commande").isNotNull())
             .groupBy(F.year("date_commande").alias("annee"), F.month("date_commande").alias("mois"))
             .agg(F.count_distinct("client").alias("n")).collect()}
    for r in distinct_clients_monthly(silver).collect():
        n = exact[(r.annee, r.mois)]
        assert (r.n_clients_approx == n) if n < 100 else abs(r.n_clients_approx - n) <= 0.05 * n
    totals = {}
    for r in silver.filter(F.col("montant_total_eur").isNotNull()).select("segment_prix", "montant_total_eur").collect():
        totals.setdefault(r.segment_prix, []).append(r.montant_total_eur)
    for r in revenue_quantiles(silver).collect():
        values = sorted(totals[r.segment_prix])
        n = len(values)
        assert r.n == n
        target = math.ceil(r.p * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value_approx]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
    counts = {r.produit: r.c for r in silver.filter(F.col("produit").isNotNull()).groupBy("produit")
              .agg(F.count(F.lit(1)).alias("c")).collect()}
    top = top_products_by_lines(silver).collect()
    assert len(top) == 20 and len({r.produit for r in top}) == 20
    e = 0.001 * sum(counts.values())
    twentieth = sorted(counts.values(), reverse=True)[19]
    assert all(abs(r.count_approx - counts[r.produit]) <= e for r in top)
    assert {p for p, c in counts.items() if c > twentieth + 2 * e} <= {r.produit for r in top}


def test_linear_forecast_extends_a_straight_line(spark):
    monthly = spark.createDataFrame([("FR", m, 100.0 + 10 * m) for m in range(24276, 24288)], "pays string, m int, revenue double")
    rows = linear_forecast(monthly, horizon=2).orderBy("step").collect()
    assert [round(r.forecast_revenue, 6) for r in rows] == [100.0 + 10 * 24288, 100.0 + 10 * 24289]
    assert (rows[0].annee, rows[0].mois) == (2024, 1)


def _one_edit(a, b):
    """True when a and b differ by exactly one insertion, deletion or replacement."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) > len(b):
        a, b = b, a
    i = 0
    while i < len(a) and a[i] == b[i]:
        i += 1
    if len(a) == len(b):
        return a[i + 1:] == b[i + 1:]
    return a[i:] == b[i + 1:]


def test_entity_resolution_on_sample_names(spark):
    import re as _re

    silver = SalesRun(spark, data_dir("odd")).silver
    names = [r.client for r in silver.filter(F.col("client").isNotNull()).select("client").distinct().collect()]

    def key(n):
        # Python's \s on text matches Unicode white space (tab, no-break space, ...)
        return _re.sub(r"\s+", " ", n).strip(" ").lower()

    keys = {n: key(n) for n in names}
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_len = {}
    for k in set(keys.values()):
        by_len.setdefault(len(k), []).append(k)
    linked = {}
    for k in set(keys.values()):
        linked.setdefault(k, set())
        if len(k) >= 8:
            for other in by_len.get(len(k), []) + by_len.get(len(k) + 1, []):
                if len(other) >= 8 and _one_edit(k, other):
                    linked[k].add(other)
    first_name = {}
    for n in sorted(names):
        first_name.setdefault(keys[n], n)
        parent[find(n)] = find(first_name[keys[n]])
    for k, others in linked.items():
        for o in others:
            parent[find(first_name[k])] = find(first_name[o])
    groups = {}
    for n in names:
        groups.setdefault(find(n), []).append(n)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.client: (r.cluster_id, r.cluster_size) for r in entity_resolution(silver).collect()}
    assert got == expected
    assert any(size > 1 for _, size in got.values())


def test_customer_segments_are_reproducible_and_separate_groups(spark):
    from comptoir.plans.segments import cluster_customers

    # invented customers in three well separated behaviour groups
    rows = [(f"a{i}", 5 + i % 3, 200 + i, 90000.0 + i) for i in range(20)]
    rows += [(f"b{i}", 300 + i, 3 + i % 2, 150.0 + i) for i in range(20)]
    rows += [(f"c{i}", 60 + i, 30 + i % 4, 5000.0 + 10 * i) for i in range(20)]
    rfm = spark.createDataFrame(rows, "client string, recency_days int, frequency long, monetary double")
    first = {r.client: r.segment for r in cluster_customers(rfm, k=3).collect()}
    again = {r.client: r.segment for r in cluster_customers(rfm, k=3).collect()}
    assert first == again and len(first) == 60
    assert sorted(set(first.values())) == [1, 2, 3]
    for prefix in "abc":
        assert len({s for c, s in first.items() if c.startswith(prefix)}) == 1
    assert first["a0"] == 1  # the highest-spending group is segment 1
