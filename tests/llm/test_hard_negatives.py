"""Hard negatives against a brute-force version, on made-up vectors."""

import math
import random

from pyspark.sql import functions as F

from vitrine.llm.hard_negatives import mine_hard_negatives

VECTORS = "vec_id long, embedding array<double>, label int, score string, rank string, is_anchor string"


def brute_force(rows, is_anchor, positives=5, negatives=5, least=80):
    usable = {}
    for i, vector, label in rows:
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            usable[i] = ([math.floor(256 * x) for x in vector], label)
    out = []
    for anchor, (own, label) in usable.items():
        if not is_anchor(anchor):
            continue
        ranked = sorted((-sum(a * b for a, b in zip(own, v, strict=True)), i) for i, (v, _) in usable.items() if i != anchor)
        near = [(-s, i) for s, i in ranked if usable[i][1] == label][:positives]
        others = [(-s, i) for s, i in ranked if usable[i][1] != label]
        for most, positive in near:
            inside = [(s, i) for s, i in others if least * most <= 100 * s <= 100 * most][:negatives]
            out += [(anchor, positive, n, i, most, s) for n, (s, i) in enumerate(inside, 1)]
    return sorted(out)


def made_up_rows():
    choose = random.Random(4)
    rows = [(i, [choose.gauss(0, 0.3) + (i % 3 == j) * 0.5 for j in range(6)], choose.randrange(3)) for i in range(400)]
    rows += [(1000 + i, rows[0][1], i % 4) for i in range(30)]
    rows += [(2000, [0.0] * 6, 1), (2001, None, 1), (2002, rows[0][1], None), (2003, [math.nan] * 6, 1), (2004, [None] * 6, 1)]
    return [*rows, (None, rows[0][1], 1), (2005, [math.inf] * 6, 1), (2006, [9000.5] * 6, 2), (2007, [-0.5] * 6, 7), rows[5]]


def mine(spark, rows, **options):
    table = spark.createDataFrame([(*row, "a", "b", "c") for row in rows], VECTORS)
    return sorted(map(tuple, mine_hard_negatives(table, F.col("vec_id") % 10 == 0, **options).collect()))


def test_negatives_equal_brute_force(spark):
    rows = made_up_rows()
    expected = brute_force(rows, lambda i: i % 10 == 0)
    assert len(expected) > 300
    assert mine(spark, rows) == expected
    # Several blocks of anchors, other numbers and a wider window.
    options = {"positives": 3, "negatives": 7, "least": 50}
    found = mine(spark, rows, positives=3, negatives=7, least_percent=50, block_anchors=16)
    assert found == brute_force(rows, lambda i: i % 10 == 0, **options)


def test_few_or_no_rows(spark):
    assert mine(spark, []) == []
    assert mine(spark, [(10, [1.0], 1)]) == []
    assert mine(spark, [(10, [1.0], 1), (11, [1.0], 1), (12, [1.0], 2)]) == [(10, 11, 1, 12, 65536, 65536)]
