"""Repeated passages against a search of all windows in plain Python."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from tracescope.llm import passages

SCHEMA = "doc_id long, text string, kept string, row string, spans string, document string, n long"


def by_all_windows(texts, size):
    """(kept bytes, removed, runs) of every text, by counting each of its windows."""
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + size] for d in data for i in range(len(d) - size + 1))
    results = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - size + 1):
            if counts[d[i : i + size]] > 1:
                gone[i : i + size] = [True] * size
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        results.append((bytes(b for b, g in zip(d, gone) if not g), sum(gone), runs))
    return results


def made_texts(size, seed):
    """Texts made up for the test: copies, near copies, shared passages around the least length, and repeats within one text."""
    r = random.Random(seed)

    def words(n):
        return "".join(r.choice("ab cé") for _ in range(n))

    shared = [words(n) for n in (size - 1, size, size + 1, 3 * size)]
    texts = [None, "", "a", "a" * (4 * size), "ab" * size, shared[2] + shared[2][1:], words(9 * size)]
    texts += [texts[-1], texts[-1][: 5 * size] + "x" + texts[-1][5 * size :]]
    texts += [words(r.randint(0, size)) + r.choice(shared) + words(r.randint(0, size)) for _ in range(40)]
    return texts


@pytest.mark.parametrize("size,most_alike", [(12, 2000), (12, 3), (400, 4)])
def test_all_repeated_bytes_go(spark, tmp_path, size, most_alike):
    texts = made_texts(size, size)
    rows = [(i, t, "k", "r", "s", "d", 1) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "d"))
    docs = spark.read.parquet(str(tmp_path / "d"))
    found = passages.without_repeated_passages(docs, min_bytes=size, most_alike=most_alike).collect()
    want = by_all_windows(texts, size)
    assert len(found) == len(texts)
    for r in found:
        assert (bytes(r.kept), r.n_removed, r.n_spans) == want[r.document.doc_id], r.document.doc_id
        assert r.n_bytes == len((r.document.text or "").encode())


def test_empty_table_and_repeated_rows(spark, tmp_path):
    text = "A passage that stands in two equal rows. " * 12
    spark.createDataFrame([(1, text), (1, text), (None, "short")], "doc_id long, text string").write.parquet(str(tmp_path / "d"))
    docs = spark.read.parquet(str(tmp_path / "d"))
    assert sorted((r.n_removed, bytes(r.kept)) for r in passages.without_repeated_passages(docs).collect()) == [(0, b"short")] + 2 * [(len(text), b"")]
    assert passages.without_repeated_passages(docs.filter("doc_id = 5")).count() == 0


def test_documents_lose_the_same_bytes_as_by_all_windows(spark, data_dir):
    rows = {r.doc_id: r for r in passages.repeated_passages_query(spark, f"{data_dir}/sf0.001").collect()}
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text").collect()
    for doc, (kept, removed, runs) in zip(docs, by_all_windows([d.text for d in docs], 400)):
        r = rows.pop(doc.doc_id)
        assert (r.n_removed, r.n_spans, r.kept_sha256) == (removed, runs, hashlib.sha256(kept).hexdigest())
    assert not rows


@pytest.mark.parametrize("depth", [1, 5, 8, 30])
def test_groups_of_equal_prefixes(depth):
    r = np.random.default_rng(depth)
    data = np.concatenate([r.integers(97, 100, 400), np.tile(r.integers(97, 100, 40), 3)]).astype(np.uint8)
    ring = bytes(data) * 2
    order = passages.prefix_order(data, depth)
    prefixes = [ring[i : i + depth] for i in order]
    assert prefixes == sorted(prefixes)
    assert passages.prefix_groups(data, order, depth).tolist() == [i == 0 or prefixes[i] != prefixes[i - 1] for i in range(len(data))]
