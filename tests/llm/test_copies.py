"""Exact copies, near copies and repeated passages against plain Python versions."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from comptoir.llm import exact_copies, near_copies, repeated_passages
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, kept string, sealed string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"w{i % 50}" for i in range(3000))
# made-up rows: NULLs, empty and long texts, repeated rows, columns named like results
ROWS = [
    (5, "one  two\nthree", "en", "x", "s"), (2, "one two three", "en", "y", "s"), (2, "one two three", "en", "y", "s"),
    (7, None, None, None, None), (8, "", "fr", "z", "s"), (9, LONG, "en", "q", "s"), (None, "alone", "en", "n", "s"),
    (11, "a " * 40, "en", "r", "s"), (12, " \t\n", "en", "t", "s"),
]


@pytest.fixture()
def odd_rows(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def sample(spark, name="odd"):
    return [tuple(r) for r in spark.read.parquet(f"{data_dir(name)}/documents.parquet").select("doc_id", "text").collect()]


def test_exact_copies_of_odd_rows(spark, odd_rows):
    marked = exact_copies.mark_copies(odd_rows)
    assert marked.columns == ["doc_id", "text", "lang", "sealed", "keep_id", "group_size", "kept", "text_sha256"]
    rows = [r for r in marked.collect() if r.text and r.text.startswith("one")]
    assert {(r.keep_id, r.group_size) for r in rows} == {(2, 3)}
    assert sum(r.kept for r in rows) == 1
    assert {r.keep_id for r in marked.filter("coalesce(text, '') = ''").collect()} == {7}
    assert exact_copies.mark_copies(odd_rows.limit(0)).count() == 0


def test_exact_copies_of_documents(spark):
    docs = sample(spark)
    digest = {i: hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", t or "").encode()).hexdigest() for i, t in docs}
    least, size = {}, Counter(digest.values())
    for i, d in sorted(digest.items()):
        least.setdefault(d, i)
    expected = {(i, least[d], size[d], least[d] == i, d) for i, d in digest.items()}
    assert {tuple(r) for r in exact_copies.exact_copies(spark, data_dir("odd")).collect()} == expected


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(text)
    runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_bit_sliced_distances():
    rng = np.random.default_rng(3)
    prints = {int(b) ^ sum(1 << int(k) for k in set(rng.integers(0, 64, n))) for b in rng.integers(0, 2**63, 30) for n in range(5)}
    prints = np.array(sorted(prints), np.uint64)
    rng.shuffle(prints)
    ends = np.where(np.arange(len(prints)) < 70, 70, len(prints))
    left, right = near_copies.close_pairs(prints, ends)
    near = {(i, j) for i in range(len(prints)) for j in range(i + 1, ends[i]) if (int(prints[i]) ^ int(prints[j])).bit_count() <= 2}
    assert near and set(zip(left.tolist(), right.tolist(), strict=True)) == near


@pytest.mark.parametrize("crowded", [4096, 1])
def test_near_copies(spark, odd_rows, monkeypatch, crowded):
    monkeypatch.setattr(near_copies, "CROWDED", crowded)
    base = [f"word{i}" for i in range(400)]
    edited = [" ".join(base[:k] + ["new"] + base[k + 1 :]) for k in range(0, 400, 20)]
    docs = [(i, t) for i, t in enumerate([" ".join(base), *edited, "", None, "Two words", "two WORDS", *[r[1] for r in ROWS]])]
    prints = [plain_fingerprint(t) for _, t in docs]
    group = list(range(len(docs)))
    for _ in docs:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    found = near_copies.near_copy_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {(r.id, r.bits % 2**64, r.component) for r in found} == set(zip(range(len(docs)), prints, group, strict=True))
    assert near_copies.near_copy_groups(odd_rows.limit(0)).count() == 0


def test_repeated_passages(spark, odd_rows):
    docs = sample(spark, "sf0.001")
    words = {i: WORD.findall(t or "") for i, t in docs}
    size = repeated_passages.WINDOW
    times = Counter(tuple(w[i : i + size]) for w in words.values() for i in range(len(w) - size + 1))
    expected = set()
    for i, own in words.items():
        gone = {j + k for j in range(len(own) - size + 1) if times[tuple(own[j : j + size])] > 1 for k in range(size)}
        left = " ".join(w for k, w in enumerate(own) if k not in gone)
        expected.add((i, len(own), len(gone), hashlib.sha256(left.encode()).hexdigest()))
    assert {tuple(r) for r in repeated_passages.repeated_passages(spark, data_dir("sf0.001")).collect()} == expected

    left = repeated_passages.drop_repeated_passages(odd_rows, cells=1 << 10)
    assert {(r.doc_id, r.n_words, r.n_removed) for r in left.collect()} == {
        (5, 3, 0), (2, 3, 0), (7, 0, 0), (8, 0, 0), (9, 3000, 3000), (None, 1, 0), (11, 40, 40), (12, 0, 0)
    }
    assert {"kept", "sealed", "lang"} <= set(left.columns)
    assert repeated_passages.drop_repeated_passages(odd_rows.limit(0), cells=1 << 10).count() == 0
