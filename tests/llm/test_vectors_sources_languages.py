"""Whitening, source comparison and language identification against brute force, on small tables made up for
the tests, with nulls, repeated rows, odd values and clashing columns."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordcell.llm import language_id, source_divergence, whitening

rng = random.Random(11)
SYLLABLES = {"xa": ["ba", "ko", "ri", "tu", "en"], "yb": ["sch", "ung", "ei", "ver", "ß"], "zc": ["ción", "ll", "ue", "ñ", "os"]}


def prose(lang: str, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


def principal_components(rows: np.ndarray):
    centred = rows - rows.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(rows))
    return centred, variances[::-1], axes[:, ::-1]


def test_whitened_embeddings_equal_an_eigenvector_solver(spark, scratch):
    generator = np.random.default_rng(3)
    good = (generator.normal(size=(300, 12)) @ np.diag(np.arange(1, 13)) * 0.1 + 5).astype(np.float32)
    data = [(i, v.tolist(), "x") for i, v in enumerate(good)] + [(300, good[0].tolist(), None), (None, good[1].tolist(), None)]
    odd = [None, [], [1.0], [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [1e30] * 12]
    rows = spark.createDataFrame(data + [(900 + i, v, None) for i, v in enumerate(odd)], "vec_id long, embedding array<float>, n string")
    rows.write.parquet(f"{scratch}/embeddings.parquet")
    got = whitening.whitened_embeddings(spark, scratch)
    assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    found = defaultdict(list)
    for r in got.orderBy("component").collect():
        found[r["vec_id"]].append(r)
    whole = np.array([np.floor(1024 * np.array(v, float)) + 100_000 for _, v, _ in data])
    centred, variances, axes = principal_components(whole)
    want = np.abs(centred @ axes[:, :8] / np.sqrt(variances[:8]))
    exact = whole.astype(int)
    deviations = ((len(exact) * exact - exact.sum(axis=0)) ** 2).sum(axis=1)
    assert set(found) == {key for key, _, _ in data}
    for (key, _, _), values, deviation in zip(data, want, deviations):
        assert [r["component"] for r in found[key]] == list(range(1, 9))
        assert np.abs([r["whitened"] for r in found[key]]) == pytest.approx(values, abs=1e-9)
        assert {(r["n"], r["deviation"]) for r in found[key]} == {(302, deviation)}
        assert [r["explained"] for r in found[key]] == pytest.approx(variances[:8] / variances.sum(), rel=1e-9)
        assert max(r["identity_error"] for r in found[key]) < 1e-12


def test_dependent_dimensions_have_no_component(spark):
    generator = np.random.default_rng(4)
    base = generator.integers(-500, 500, (200, 3))
    rows = np.hstack([base, base @ generator.integers(-3, 3, (3, 4)), np.full((200, 1), 7)])
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, vector array<bigint>")
    model = whitening.fit_whitening(vectors)
    _, variances, _ = principal_components(rows.astype(float))
    assert model.variances == pytest.approx(variances[:3], rel=1e-9) and whitening.identity_error(vectors, model) < 1e-9
    assert whitening.fit_whitening(vectors.withColumn("vector", F.array(F.lit(5).cast("bigint")))) is None
    assert whitening.fit_whitening(whitening.usable(vectors.limit(0))) is None


def test_great_distances_stay_exact():
    rows = np.array([[0, 10**9], [10**9, 5]])
    model = whitening.Whitening(10**6, np.array([3, 4]), np.eye(2), np.ones(2), np.ones(2))
    assert model.deviations(rows).tolist() == [sum((10**6 * int(x) - s) ** 2 for x, s in zip(row, (3, 4))) for row in rows]


def shares(counts: Counter, kept: list[str]) -> dict[str, int]:
    total = sum(counts[t] for t in kept) + 5 * len(kept)
    return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}


def compared(documents: list[tuple], least: int, most: int) -> set[tuple]:
    small = {c: c + 32 for c in range(65, 91)}
    counts, documents_with, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in ((lang or "", source or "", text or "") for lang, source, text in documents):
        terms = [t.translate(small) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        counts[lang, source].update(terms)
        documents_with[lang].update(set(terms))
        groups.add((lang, source))
    result = set()
    for lang, source in groups:
        kept = [t for t, n in documents_with[lang].items() if n >= least]
        others = {s: shares(counts[lang, s], kept) for l, s in groups if l == lang}
        own, usual = others[source], shares(sum((counts[lang, s] for s in others), Counter()), kept)
        values = {
            "pair": {s: sum(abs(own[t] - q[t]) for t in kept) for s, q in others.items() if s != source},
            "term": {t: own[t] - usual[t] for t in kept if counts[lang, source][t] and own[t] > usual[t]},
        }
        for part, value in values.items():
            ranked = sorted(value, key=lambda item: (-value[item], item.encode()))[: most if part == "term" else None]
            result |= {(lang, source, part, item, value[item], rank) for rank, item in enumerate(ranked, 1)}
    return result


@pytest.mark.parametrize(("block", "text_bytes"), [(4_000_000, 16_000_000), (50, 1000)])
def test_source_comparison_equals_brute_force(spark, monkeypatch, block, text_bytes):
    monkeypatch.setattr(source_divergence, "BLOCK_SHARES", block)
    monkeypatch.setattr(source_divergence, "SLICE_BYTES", text_bytes)
    documents = [(lang, f"s{rng.randrange(4)}", prose(lang, rng.randrange(40)).title()) for lang in SYLLABLES for _ in range(60)]
    documents += rng.choices(documents, k=90) + [("xa", "s1", documents[0][2])] * 50
    documents += [(None, None, None), (None, "s1", "İx 12 É-é"), ("xa", "only here", ""), ("lone", "s", "one text"), ("xa", None, "ba Ko")]
    frame = spark.createDataFrame([(*d, 1, "k") for d in documents], "lang string, source string, text string, n int, item string")
    got = source_divergence.compare_sources(frame, 5, 7)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == compared(documents, 5, 7)
    assert source_divergence.compare_sources(frame.limit(0)).count() == 0


def test_languages_are_told_from_words_and_pieces(spark, scratch):
    data = [(i, prose(lang, rng.randrange(5, 60)), lang, "x") for i, lang in enumerate(rng.choices(list(SYLLABLES), [6, 3, 1], k=900))]
    data += [(i, text, lang, None) for i, (text, lang) in enumerate([(None, "xa"), ("", "yb"), ("12 ... —", "xa"), ("北京", None), (prose("yb", 30_000), None), ("sch" * 50_000, None)], 900)]
    data += [data[5]] * 3 + [(None, prose("zc", 50), None, None)]
    spark.createDataFrame(data, "doc_id long, text string, lang string, score string").write.parquet(f"{scratch}/documents.parquet")
    got = language_id.document_languages(spark, scratch)
    assert got.columns == ["doc_id", "held_out", "lang_pred", "score"]
    found = {r["doc_id"]: r for r in got.collect()}
    assert got.count() == len(data) and all(0 <= r["score"] <= 1 for r in found.values())
    held_out = [i for i in range(900) if found[i]["held_out"]]
    assert len(held_out) > 100 and np.mean([found[i]["lang_pred"] == data[i][2] for i in held_out]) > 0.99
    assert [found[i]["lang_pred"] for i in range(900, 906)] == ["und", "und", "und", "xa", "yb", "yb"] and found[None]["lang_pred"] == "zc"
    untrained = language_id.fit_languages(spark.createDataFrame([], "lang string, text string"))
    assert {tuple(r)[1:] for r in language_id.identify(spark.createDataFrame(data[:3], "doc_id long, text string, a string, b string"), untrained).collect()} == {("und", 0.0)}


def test_words_vote_before_pieces_and_long_pieces_before_short_ones():
    rows = {(0, "known"): 0, (3, " un"): 1, (3, "wn "): 2, (2, "kn"): 3, (1, "z"): 4}
    model = language_id.LanguageModel(["a", "b"], np.zeros(2), rows, np.arange(10.0).reshape(5, 2))
    assert [model.vote(word).tolist() for word in ("known", "unown", "kn", "zz", "q")] == [[0, 1], [3, 4], [6, 7], [8, 9], [0, 0]]
