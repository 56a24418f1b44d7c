"""Vector codes and hard negatives against plain Python over all pairs."""

import math
import random

import numpy as np
import pytest

from tracescope.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, row string, vector string, id string, anchor string"


def made_rows(count, size, seed):
    """Rows around a few middles, with repeated vectors, repeated rows and unusable ones."""
    r = random.Random(seed)
    middles = [[r.uniform(-1, 1) for _ in range(size)] for _ in range(4)]
    rows = [(i, [x + r.gauss(0, 0.3) for x in r.choice(middles)], r.choice([0, 0, 1, 2])) for i in range(count)]
    rows += [(count + i, rows[i % 5][1], i % 3) for i in range(20)]
    odd = [None, [None] * size, [math.nan] + [0.0] * (size - 1), [math.inf] * size, [0.0] * size, [-2.5] * size]
    rows += [(count + 100 + i, v, 1) for i, v in enumerate(odd)] + [(count + 200, rows[0][1], None)]
    return [(*row, "r", "v", "i", "a") for row in rows + rows[:1]]


def whole(vector):
    if vector is None or any(x is None or not math.isfinite(x) for x in vector):
        return None
    return [math.floor(256 * float(np.float32(x))) for x in vector]


def by_plain_rounds(vectors, parts, entries, rounds):
    """Codes, errors and codebooks for vectors in the order of their ids."""
    width = len(vectors[0]) // parts
    cut = [[v[i * width : (i + 1) * width] for v in vectors] for i in range(parts)]
    books = [c[:entries] for c in cut]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for c, book in zip(cut, books):
            of = [nearest(p, book)[1] for p in c]
            for i in set(of):
                members = [p for p, o in zip(c, of) if o == i]
                book[i] = [sum(x) // len(members) for x in zip(*members)]
    found = [[nearest(c[n], book) for c, book in zip(cut, books)] for n in range(len(vectors))]
    return ["".join(f"{i:02x}" for _, i in f) for f in found], [sum(d for d, _ in f) for f in found], books


@pytest.mark.parametrize("parts,entries,count", [(4, 12, 300), (2, 64, 500), (8, 3, 40), (2, 200, 60)])
def test_codes_are_those_of_plain_rounds(spark, parts, entries, count):
    rows = made_rows(count, 8, parts)
    found, codebooks = vector_codes.compressed(spark.createDataFrame(rows, SCHEMA).repartition(3), parts=parts, entries=entries)
    usable = sorted((r[0], whole(r[1])) for r in rows if whole(r[1]) is not None)
    codes, errors, books = by_plain_rounds([v for _, v in usable], parts, entries, 2)
    assert codebooks.tolist() == books
    assert sorted((r.row.vec_id, r.code, r.error) for r in found.collect()) == [(i, c, e) for (i, _), c, e in zip(usable, codes, errors)]


def test_codes_of_no_and_of_odd_vectors(spark):
    table = spark.createDataFrame(made_rows(5, 8, 1), SCHEMA)
    found, codebooks = vector_codes.compressed(table.filter("vec_id < 0"))
    assert found.count() == 0 and codebooks.size == 0
    short = spark.createDataFrame([(None, [1.0]), (2, []), (3, [1.0, 2.0, 3.0])], "vec_id long, embedding array<double>")
    found, codebooks = vector_codes.compressed(short, parts=2, entries=3)
    assert codebooks.tolist() == [[[0, 0], [256, 512], [256, 0]], [[0, 0], [768, 0], [0, 0]]]
    assert {(r.row.vec_id, r.code, r.error) for r in found.collect()} == {(None, "0200", 0), (2, "0000", 0), (3, "0101", 0)}


def by_all_pairs(rows, is_anchor):
    rows = sorted({r[0]: (r[0], whole(r[1]), r[2]) for r in rows if whole(r[1]) is not None and r[2] is not None}.values())
    result = set()
    for a, v, label in rows:
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other == label) for i, w, other in rows if i != a)
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            fitting = [(i, n) for n, i, same in scored if not same and -30 * p <= -100 * n <= -90 * p][:10]
            result |= {(a, positive, rank, i, -p, -n) for rank, (i, n) in enumerate(fitting, 1)}
    return result
