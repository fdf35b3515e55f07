"""Hard negatives against a plain loop over made-up vectors."""

import math
import random

import pytest
from pyspark.sql import functions as F

from ticklake.llm.negatives import hard_negatives


def literal_negatives(rows, every, positives=5, negatives=10):
    def usable(v):
        return v and all(x is not None and math.isfinite(x) for x in v)

    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows if i is not None and label is not None and usable(v)]
    rows = [r for r in rows if sum(x * x for x in r[2]) < 2**56]
    rows = {r[0]: r for r in sorted(rows, reverse=True)}.values()
    out = []
    for i, label, v in rows:
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in rows if j != i and len(w) == len(v))
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fitting = [(n, j) for n, j, other in scored if other != label and 30 * -p <= 100 * -n <= 90 * -p][:negatives]
            out += [(i, positive, rank + 1, j, -p, -n) for rank, (n, j) in enumerate(fitting)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.02, 1.0, 20_000.0])
def test_matches_a_plain_loop(spark, spread):
    rng = random.Random(int(spread * 100))
    base = [[rng.gauss(0, spread) for _ in range(6)] for _ in range(12)]
    rows = [(i, rng.randrange(3), [x + rng.gauss(0, spread / 3) for x in rng.choice(base)]) for i in range(-40, 400)]
    copy = [float(spread)] * 6
    rows += [(1000 + i, i % 2, copy) for i in range(150)]
    rows += [(None, 1, copy), (2000, None, copy), (2010, 1, None), (2020, 1, []), (2030, 1, [float("nan")] * 6),
             (2040, 1, [None] * 6), (2050, 1, [1e300] * 6), (2060, 9, copy), (2070, 1, [spread] * 3), (2080, 0, [spread] * 3),
             (2071, 1, [spread] * 3), (2081, 0, [spread / 2] * 3), (10, 5, copy), (10, 5, copy), (20, -1, copy)]
    frame = spark.createDataFrame(rows, "vec_id long, label int, vector array<double>").withColumn("slot", F.lit("x"))
    got = [tuple(r) for r in hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()]
    wanted = literal_negatives(rows, 10)
    assert sorted(got) == wanted and len(wanted) > 100


def test_empty_table_and_no_anchor(spark):
    empty = spark.createDataFrame([], "vec_id long, label int, vector array<float>")
    assert hard_negatives(empty, F.lit(True)).count() == 0
    some = spark.createDataFrame([(1, 1, [1.0]), (2, 2, [1.0])], "vec_id long, label int, vector array<float>")
    assert hard_negatives(some, F.lit(False)).count() == hard_negatives(some, F.lit(True)).count() == 0
