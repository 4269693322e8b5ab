import random
from collections import Counter

from wordcell.operators.sketches import distinct_estimate, heavy_hitters


def test_heavy_hitters_against_exact_counts(spark):
    rng = random.Random(7)
    words = [f"w{min(int(rng.paretovariate(1.1)), 5000)}" for _ in range(60000)] + ["hot"] * 20000
    df = spark.createDataFrame([(w, 1) for w in words], "word string, w long").repartition(6)
    phi, eps = 0.01, 0.002
    got = {r["word"]: r["est_cnt"] for r in heavy_hitters(df, phi, eps).collect()}
    exact = Counter(words)
    n = len(words)
    for word, cnt in exact.items():
        if cnt >= phi * n:
            assert word in got
    for word, est in got.items():
        assert exact[word] >= (phi - eps) * n
        assert abs(exact[word] - est) <= eps * n


def test_distinct_estimate_within_three_percent(spark):
    df = spark.createDataFrame([(f"x{i % 20000}",) for i in range(100000)], "word string")
    est = distinct_estimate(df).first()["words"]
    assert abs(est - 20000) / 20000 < 0.03


def test_summary_folds_many_chunks_within_bound():
    import pyarrow as pa

    from wordcell.operators.sketches import _misra_gries

    rng = random.Random(11)
    words = [f"w{min(int(rng.paretovariate(1.05)), 3000)}" for _ in range(30000)] + ["hot"] * 9000
    rng.shuffle(words)
    batches = [
        pa.record_batch({"word": pa.array(words[i : i + 700]), "w": pa.array([1] * len(words[i : i + 700]), pa.int64())})
        for i in range(0, len(words), 700)
    ]
    k = 200
    out = pa.Table.from_batches(list(_misra_gries(k, chunk_rows=2000)(iter(batches)))).to_pylist()
    total = [r["est"] for r in out if r["word"] is None]
    counters = {r["word"]: r["est"] for r in out if r["word"] is not None}
    assert total == [len(words)]
    assert len(counters) <= k
    exact = Counter(words)
    for word, cnt in exact.items():
        est = counters.get(word, 0)
        assert est <= cnt
        assert cnt - est <= len(words) / (k + 1)
