import numpy as np
import pytest
from pyspark.sql import functions as F

from spokes.operators.quantiles import exact_percentiles

PS = (0.1, 0.25, 0.5, 0.75, 0.9)


def _numpy_percentiles(values):
    v = np.sort(np.array(values, dtype=float))
    return [float(np.quantile(v, p, method="linear")) for p in PS] if len(v) else [None] * len(PS)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_percentiles_equal_linear_interpolation(spark, seed):
    rng = np.random.default_rng(seed)
    rows = []
    # Group 0 is heavy with many ties, group 1 small, group 2 has one value, group 3 only
    # NULLs; NULLs are sprinkled into the others.
    for g, n in ((0, 3000), (1, 7), (2, 1)):
        vals = rng.integers(-50, 400, size=n) if g == 0 else rng.integers(-5, 5000, size=n)
        rows += [(g, int(x)) for x in vals] + [(g, None)] * 3
    rows += [(3, None)] * 4
    df = spark.createDataFrame(rows, "g int, v long").repartition(5)
    got = {r.g: (r.n, r.q) for r in exact_percentiles(df, "v", ["g"], PS).collect()}
    for g in (0, 1, 2, 3):
        vals = [v for k, v in rows if k == g and v is not None]
        n, q = got[g]
        assert n == len(vals)
        want = _numpy_percentiles(vals)
        for a, b in zip(q, want):
            assert (a is None and b is None) or a == pytest.approx(b, abs=1e-9)


def test_exact_percentiles_equal_the_percentile_aggregate(spark):
    rng = np.random.default_rng(11)
    rows = [(int(g), int(v)) for g, v in zip(rng.integers(0, 4, 5000), rng.integers(0, 10_000, 5000))]
    df = spark.createDataFrame(rows, "g int, v long")
    mine = {r.g: r.q for r in exact_percentiles(df, "v", ["g"], PS).collect()}
    spark_own = {
        r.g: r.q for r in df.groupBy("g").agg(F.percentile("v", F.array(*[F.lit(p) for p in PS])).alias("q")).collect()
    }
    assert mine.keys() == spark_own.keys()
    for g in mine:
        assert mine[g] == pytest.approx(spark_own[g], abs=1e-9)
