"""Ranked search against scoring every pair of query and document. All texts are made up."""

import math
import random
import re
from collections import Counter

from comptoir.llm import lexical_search


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_search(docs, queries, top):
    """Score all documents for every query by the same formula, one pair at a time."""
    words = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    held = [(i, Counter(words.findall(lowered(t)))) for i, t in docs]
    n_docs, n_terms = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    asked = {}
    for item, text in queries:
        asked.setdefault(item, set()).update(words.findall(lowered(text)))
    rows = []
    for item, terms in asked.items():
        scores = []
        for doc, c in held:
            m = 50 + 50 * c.total() * n_docs // max(n_terms, 1)
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if c[t])
            if score > 0:
                scores.append((-score, -1 if doc is None else doc, doc))
        rows += [(item, k, doc, -score) for k, (score, _, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows, key=repr)


def test_search_matches_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK", 40)
    monkeypatch.setattr(lexical_search, "BUNDLE", 4)
    rng = random.Random(11)
    vocabulary = [f"w{int(rng.paretovariate(0.6)) % 300}" for _ in range(4000)] + ["Été", "İx", "中文", "a_b", "É"]
    sentence = lambda n: " ".join(rng.choices(vocabulary, k=n))
    docs = [(i, sentence(rng.randint(0, 60)).title()) for i in range(400)]
    docs += [(None, docs[7][1]), (900, None), (901, ""), (902, "w1 " * 20000), (903, docs[5][1]), (903, docs[5][1])]
    queries = [(i, sentence(rng.randint(1, 12))) for i in range(20)] + [(3, "w5 w9"), (30, None), (31, "..."), (32, "nowhere"), (33, docs[5][1])]
    left = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(5)
    right = spark.createDataFrame(queries, "item_id long, text string")
    found = lexical_search.search(left, right, top=15)
    assert sorted(map(tuple, found.collect()), key=repr) == plain_search(docs, queries, 15)
    assert lexical_search.search(left.limit(0), right).count() == 0 == lexical_search.search(left, right.limit(0)).count()
