"""Operators on texts against brute force, on small tables with nulls, empty texts, repeated rows and clashing columns."""

import io
import random
import re
import time
import zlib
from collections import Counter
from hashlib import sha256
from itertools import combinations
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F
from table_rows import rows

from wordcell.llm import decontamination, language_model, quality, secrets, simhash, substrings, token_files, toxicity, warc
from wordcell.llm.components import connected_components
from wordcell.llm.simple8b import pack, unpack
from wordcell.llm.text import ascii_lower_words, plain_words

rng = random.Random(5)
SYLLABLES = ["ba", "ko", "ri", "tu", "en", "os", "ly", "ma", "pi", "und"]


def prose(n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n))


DOCUMENTS = "doc_id long, text string, key string, found long"


@pytest.fixture(scope="module")
def odd(spark):
    """Texts made up for the tests, with columns whose names the operators use too."""
    long = prose(5000)
    texts = [None, "", "  \n ", "word", long, long, long + " end", "a b c", "é 北京 😀 " * 30, prose(80), prose(80)]
    data = [(i, text, f"k{i}", None) for i, text in enumerate(texts)]
    return spark.createDataFrame([*data, data[9], (None, prose(60), None, 1), (None, None, None, None)], DOCUMENTS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_toxicity_is_learnt_from_positives_and_unlabelled_texts(spark, odd, empty):
    def text(toxic):
        words = prose(60).split()
        return " ".join([*words, *(rng.choices(["grubby", "vile", "rotten"], k=4) if toxic else [])])

    toxic = [i % 5 == 0 for i in range(900)]
    documents = spark.createDataFrame([(i, text(t)) for i, t in enumerate(toxic)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic[:600])], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(documents.where("doc_id < 600"), labels)
    scored = documents.where("doc_id >= 600").select("doc_id", toxicity.toxicity(F.col("text"), model).alias("p")).collect()
    assert np.mean([(r["p"] >= toxicity.THRESHOLD) == toxic[r["doc_id"]] for r in scored]) > 0.97
    assert all(0 <= r[0] <= 1 for r in odd.select(toxicity.toxicity(F.col("text"), model)).collect())
    untrained = toxicity.fit_toxicity(empty, spark.createDataFrame([], "doc_id long, toxic int"))
    assert not untrained.weights and odd.select(toxicity.toxicity(F.col("text"), untrained)).distinct().count() == 1


def test_toxicity_learns_from_one_row_of_each_document(spark):
    texts = [(i, prose(30) + (" vile" if i % 4 == 0 else "")) for i in range(400)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    repeated = documents.union(documents.where("doc_id < 3").crossJoin(spark.range(500)).select("doc_id", "text"))
    once, often = (toxicity.fit_toxicity(d, labels, max_unlabelled=300) for d in (documents, repeated))
    assert once.weights and often.weights == pytest.approx(once.weights, abs=1e-3) and often.bias == pytest.approx(once.bias, abs=1e-3)


def test_packed_integers_round_trip():
    generator = np.random.default_rng(2)
    for n in (0, 1, 511, 512, 513, 3000):
        for bits in (1, 7, 16, 33, 60, 64):
            values = generator.integers(0, 2**bits - 1, n, np.uint64, endpoint=True)
            values[generator.random(n) < 0.5] &= np.uint64(3)
            assert (unpack(pack(values)) == values).all()


def test_token_files_hold_the_tokenizers_ids(spark, odd, empty, scratch):
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(odd, f"{scratch}/t", path, 2)
    read = token_files.read_token_files(spark, f"{scratch}/t").orderBy("start").collect()
    tokenizer = Tokenizer.from_file(path)
    key = lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, r["text"] is not None, (r["text"] or "").encode())
    start = 0
    for got, row in zip(read, sorted(odd.collect(), key=key), strict=True):
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2]
        assert (got["doc_id"], got["start"], np.frombuffer(got["tokens"], "<u4").tolist()) == (row["doc_id"], start, ids)
        start += len(ids)
    token_files.write_token_files(empty, f"{scratch}/e", path, 2)
    assert token_files.read_token_files(spark, f"{scratch}/e").count() == 0


def test_ids_of_letters_with_combining_marks(spark, scratch):
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    marks = [chr(c) for c in (0x300, 0x301, 0x308, 0x30A, 0x323, 0x331, 0x345, 0x36F, 0x3B1, 0x5B0)]
    texts = ["H\u0331 T\u0308 plain"] + ["".join(rng.choices([*"HJTWYhjtwyAe. ", *marks], k=30)) for _ in range(1500)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    token_files.write_token_files(documents, f"{scratch}/t", path, 2)
    tokenizer = Tokenizer.from_file(path)
    for r in token_files.read_token_files(spark, f"{scratch}/t").collect():
        assert np.frombuffer(r["tokens"], "<u4").tolist() == [*tokenizer.encode(texts[r["doc_id"]], add_special_tokens=False).ids, 2]


def test_language_model_equals_the_formula(spark, odd, empty):
    data = [(r["doc_id"], r["text"], i % 3 > 0) for i, r in enumerate(odd.collect())]
    scored = language_model.score_texts(spark.createDataFrame(data, "doc_id long, text string, learn boolean"), bucket_bytes=20_000)
    end = b"\n"
    texts = [(d, [*ascii_lower_words(t), end], learn) for d, t, learn in data]
    words, pairs = Counter(), Counter()
    for _, w, learn in texts:
        if learn:
            words.update(w)
            pairs.update(zip([end, *w], w))
    total = sum(words.values())
    p = lambda w: (words[w] + 1) / (total + len(words) + 1)
    k = lambda v: (words[v] + 1) ** 0.7
    want = [
        (d, learn, len(w), sum(words[x] > 0 for x in w), total, round(sum(log10(p(x)) for x in w), 5),
         round(sum(log10((pairs[v, x] + k(v) * p(x)) / (words[v] + k(v))) for v, x in zip([end, *w], w)), 5))
        for d, w, learn in texts
    ]
    got = scored.select("doc_id", "learn", "n_tokens", "n_known", "train_tokens", F.round("base_score", 5), F.round("score", 5))
    assert rows(got) == sorted(want, key=repr)
    assert language_model.score_texts(empty.select("doc_id", "text", F.lit(True).alias("learn"))).count() == 0


def test_edited_benchmark_copies_are_found(spark, odd, empty):
    items = [(i, prose(n)) for i, n in enumerate((15, 20, 40, 100))] + [(4, "too short"), (5, None), (0, None)]
    documents = []
    for i, text in items[:4]:
        words = plain_words(text)
        edits = max(1, len(words) // 10)
        for at in rng.sample(range(1, len(words) - 1), edits):
            words[at] = b"changed"
        documents += [(i, prose(50) + ". " + text.upper() + "! " + prose(50)), (10 + i, prose(30) + " " + b" ".join(words).decode() + " " + prose(30))]
        documents.append((20 + i, prose(30) + " " + " ".join(text.split()[: len(text.split()) // 2]) + " " + prose(30)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    documents = spark.createDataFrame([(i, t, None, None) for i, t in documents], DOCUMENTS).union(odd.where("doc_id is null or doc_id > 8").withColumn("doc_id", F.col("doc_id") + 100))
    found = decontamination.find_benchmark_copies(documents, benchmark)
    assert rows(found, "doc_id", "item_id") == sorted([(a + i, i) for i in range(4) for a in (0, 10)], key=repr)
    kept = decontamination.without_benchmark_copies(documents, benchmark)
    assert kept.columns == documents.columns and kept.count() == documents.count() - 8
    assert decontamination.find_benchmark_copies(empty, benchmark).count() == 0
    assert decontamination.find_benchmark_copies(documents, benchmark.limit(0)).count() == 0


def test_rows_without_an_id_are_judged_one_by_one(spark):
    item = prose(20)
    texts = [(None, prose(60)), (None, f"{prose(20)} {item}"), (None, None), (7, prose(60)), (7, f"{item} {prose(9)}"), (7, f"{item} {prose(9)}")]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    kept = decontamination.without_benchmark_copies(documents, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert rows(kept) == sorted([texts[0], texts[2], texts[3]], key=repr)


def test_a_lower_similarity_finds_copies_with_more_edits(spark):
    words = [f"word{i}" for i in range(20)]
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    for at in (4, 9, 14):
        words[at] = "changed"
    documents = spark.createDataFrame([(7, f"{prose(30)} {' '.join(words)} {prose(30)}")], "doc_id long, text string")
    assert rows(decontamination.find_benchmark_copies(documents, benchmark, 0.7)) == [(7, 1, 0.7)]
    assert decontamination.find_benchmark_copies(documents, benchmark).count() == 0


def test_short_items_are_found_word_for_word(spark, odd, empty):
    items = [(1, "Blue whale"), (2, "one"), (2, "one"), (3, "a b c d e"), (4, ""), (5, None), (6, "blue whale's song")]
    texts = [(1, "A BLUE, whale; one"), (2, "blue big whale"), (3, None), (None, "the blue whale s song"), (4, "stone a b c d e"), (1, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_short_items(spark.createDataFrame(texts, "doc_id long, text string"), benchmark)
    assert rows(found) == sorted([(1, 1), (1, 2), (None, 1), (None, 6)], key=repr)
    assert decontamination.find_short_items(empty, benchmark).count() == 0
    assert decontamination.find_short_items(odd, benchmark.limit(0)).count() == 0


def test_alignment_near_seeds_equals_alignment_of_the_whole_passage():
    for _ in range(60):
        item = prose(rng.randint(6, 25)).split()  # of five words, one missing leaves no seed
        passage = prose(rng.randint(0, 400)).split()
        for _ in range(rng.randint(0, 3)):
            copy = list(item)
            copy[rng.randrange(len(copy))] = "changed"
            at = rng.randint(0, len(passage))
            passage[at:at] = copy
        whole = decontamination.alignment(" ".join(item), " ".join(passage))
        near = decontamination.near_alignment(" ".join(item), " ".join(passage))
        assert near == whole if whole >= 0.8 else near <= whole


def test_alignment_counts_edits():
    item = "a b c d e f g h i j"
    assert decontamination.alignment(item, f"x {item} y") == 1
    assert decontamination.alignment(item, "x a b c d X f g h i j y") == 0.8
    assert decontamination.alignment(item, "x a b c d e X f g h i j y") == 0.8
    assert decontamination.alignment(item, "x a b c d f g h i j") == 0.7


def test_secrets_are_scanned_once_and_found_at_every_path(spark, empty, scratch):
    # Made-up credentials.
    key = "AKIA" + "Q7" * 9
    text = f'é😀 Password = "hunter22x" then {key}, token: ab; {"0a" * 12}'
    versions = spark.createDataFrame([(1, text, "x", None), (2, text, None, 3), (3, "clean", None, None), (4, None, None, None)], DOCUMENTS)
    ledger = secrets.scan_into_ledger(versions, f"{scratch}/ledger")
    assert ledger.count() == 3 * 3  # three texts, three rules
    assert secrets.scan_new_blobs(versions, ledger).count() == 0
    changed = (*secrets.RULES[:2], secrets.Rule("hex", "[0-9a-f]{30,}", 0, 30))
    assert secrets.scan_new_blobs(versions, ledger, changed).count() == 3
    spans = secrets.blob_findings(ledger).collect()[0]["spans"]
    at = text.index(key), text.index("0a0a")
    assert [(s["kind"], s["start"], s["end"]) for s in spans] == [
        ("assign", 3, 3 + len('Password = "hunter22x')), ("access", at[0], at[0] + len(key)), ("hex", at[1], at[1] + 24)]
    clean = secrets.redact_secrets(versions, ledger)
    hidden = 'é😀 [SECRET]" then [SECRET], token: ab; [SECRET]'
    assert clean.columns == versions.columns
    assert rows(clean) == sorted([(1, hidden, "x", None), (2, hidden, None, 3), (3, "clean", None, None), (4, None, None, None)], key=repr)
    assert secrets.scan_new_blobs(empty).count() == 0


def test_secrets_equal_a_plain_scan_and_take_linear_time(spark):
    # Made-up credentials.
    kinds = [("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
             ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]
    parts = ["Token=abcdef12 ", "é😀", "secret: abc, ", "AKIA" + "Q7" * 9 + " ", "0a" * 13 + "\n", "api_key='" + "f0" * 15 + "' ", "AKIAX ", "beef "]
    texts = ["".join(rng.choices(parts, k=n)) for n in (0, 1, 3, 10, 255, 256, 257, 700, 2000)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ledger = secrets.scan_new_blobs(documents)
    found = {r["blob"]: r["spans"] for r in secrets.blob_findings(ledger).collect()}
    clean = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(documents, ledger).collect()}
    for i, text in enumerate(texts):
        want = sorted((m.start(), rank, kind, m.end()) for rank, (kind, pattern, group, least) in enumerate(kinds)
                      for m in re.finditer(pattern, text) if len(m[group]) >= least)
        assert [tuple(s) for s in found.get(sha256(text.encode()).hexdigest(), [])] == want
        hidden, at = "", 0
        for start, _, _, end in want:
            hidden += text[at:start] + "[SECRET]" if start >= at else ""
            at = max(at, end)
        assert clean[i] == hidden + text[at:]
    seconds = []
    for n in (500, 10_000, 40_000):  # the first only warms up
        long = spark.createDataFrame([(1, "token=abcdefgh " * n)], "doc_id long, text string")
        started = time.perf_counter()
        ledger = secrets.scan_new_blobs(long)
        assert secrets.redact_secrets(long, ledger).first()["text"] == "[SECRET] " * n
        seconds.append(time.perf_counter() - started)
    assert seconds[2] < 4 * seconds[1] + 3


def test_an_archive_with_a_wrong_length_is_read_in_linear_time():
    records = [warc.record_bytes(i, None, b"x" * 20_000, None, "2020-01-01T00:00:00Z") for i in range(3000)]
    records[5] = records[5].replace(b"Content-Length: 20", b"Content-Length: 99999920", 1)  # deliberately damaged for the test
    started = time.perf_counter()
    found = list(warc.read_records(io.BytesIO(b"".join(records))))
    assert [r.headers["warc-record-id"] for r in found if not r.problem] == [f"<urn:page:{i}>" for i in range(3000) if i != 5]
    assert time.perf_counter() - started < 10


def test_groups_that_span_batches_stay_whole():
    import pyarrow as pa

    signatures = np.sort(np.repeat([1, 2, 3, 7], [3, 40, 1, 25]))
    values = np.arange(len(signatures)) * 1_000_003 % 97
    table = pa.record_batch([pa.array(signatures), pa.array(values)], ["signature", "fingerprint"])
    whole = [b.to_pylist() for b in simhash._links(2)([table])]
    for size in (1, 7, 43, 44):
        pieces = [table.slice(at, size) for at in range(0, len(signatures), size)]
        parts = [b.to_pylist() for b in simhash._links(2)([table.slice(0, 0), *pieces])]
        assert sum(parts, []) == sum(whole, [])


def test_near_duplicates_equal_brute_force(spark, odd, empty):
    found = simhash.near_duplicates(odd).collect()
    prints = [r["fingerprint"] & (1 << 64) - 1 for r in found]
    reach = [{i for i, q in enumerate(prints) if (p ^ q).bit_count() <= 2} for p in prints]
    for _ in prints:
        reach = [set().union(*(reach[j] for j in r)) for r in reach]
    ids = [r["doc_id"] for r in found]
    for r, near in zip(found, reach):
        assert r["component_id"] == min((ids[i] for i in near if ids[i] is not None), default=None)
    kept = simhash.keep_one_of_each(odd)
    assert kept.columns == odd.columns and kept.count() == len({frozenset(r) for r in reach})
    assert simhash.keep_one_of_each(empty).count() == 0


@pytest.mark.parametrize("size", [300, 4000])
def test_links_in_groups_of_any_size_equal_brute_force(spark, size):
    base = rng.getrandbits(64)
    values = sorted({base ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(0, 4))}) for _ in range(size)})
    signed = np.array(values, np.uint64).view(np.int64)
    edges = simhash.near_fingerprints(spark.createDataFrame([(int(v),) for v in signed], "fingerprint long"))
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    array, label = np.array(values, np.uint64), np.arange(len(values))
    near = [np.flatnonzero(np.bitwise_count(array ^ v) <= 2) for v in array]
    while True:
        new = np.array([label[n].min() for n in near])
        if (new == label).all():
            break
        label = new
    classes = {}
    for i, l in enumerate(label):
        classes.setdefault(l, set()).add(got.get(int(signed[i]), int(signed[i])))
    assert all(len(c) == 1 for c in classes.values()) and len(set().union(*classes.values())) == len(classes)


def test_long_paths_are_one_component(spark):
    edges = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert rows(connected_components(edges)) == sorted(((i, 0) for i in range(201)), key=repr)
    assert connected_components(edges.limit(0)).count() == 0


def test_quality_counts_equal_brute_force(spark, odd, scratch):
    lines = "one two three\n\none two three\n # $x one two three four"
    documents = odd.union(spark.createDataFrame([(50, lines, None, None), (51, "ab cd " * 60, None, None), (52, "a\u00a0b  \x0b c", None, None)], DOCUMENTS))
    documents.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(9, 1), (10, 1), (4, 1), (None, 1)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    got = quality.document_quality(spark, scratch).drop("log_ratio", "kept")
    want = []
    for row in documents.collect():
        text = row["text"] or ""
        words = [w.decode() for w in text.encode().split()]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)})
        full = [line for line in text.split("\n") if line.encode().split()]
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        want.append((row["doc_id"], len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(full) - len(set(full)), repeated, failed))
    assert rows(got) == sorted(want, key=repr)


def test_archives_round_trip_and_salvage(spark, scratch):
    data = [(1, "http://a/1", "<p>é"), (2, None, "<p>é"), (3, "http://a/3", None), (4, "u", ""), (None, "u", "alone"), (5, "u", "x" * 100_000), (5, "u", "x" * 100_000)]
    pages = warc.with_revisits(spark.createDataFrame(data, "page_id long, url string, html string"))
    archives = warc.write_archives(pages, f"{scratch}/warc", file_bytes=1)
    read = warc.read_archives(archives).collect()
    assert len(read) == len(data) and not any(r["problem"] for r in read)
    kinds = Counter((r["headers"]["warc-type"], r["headers"].get("warc-refers-to"), r["payload_bytes"]) for r in read)
    assert kinds == Counter({("revisit", "<urn:page:2>", 5): 1, ("response", None, 5): 2, ("revisit", "<urn:page:4>", 0): 1, ("response", None, 0): 1, ("response", None, 100_000): 2})

    records = [warc.record_bytes(i, None, rng.randbytes(500 + i), None, "2020-01-01T00:00:00Z") for i in range(30)]
    for parts in (records, [(z := zlib.compressobj(wbits=31)).compress(r) + z.flush() for r in records]):
        damaged = list(parts)  # deliberately corrupted for the test
        damaged[3] = damaged[3][:100] + b"\0" * 20 + damaged[3][120:]
        damaged[9], damaged[20], damaged[29] = damaged[9][:50], b"junk" + damaged[20], damaged[29][:-30]
        found = list(warc.read_records(io.BytesIO(b"".join(damaged))))
        ids = {r.headers["warc-record-id"] for r in found if not r.problem}
        assert ids >= {f"<urn:page:{i}>" for i in range(30) if i not in (3, 9, 29)}
        assert sum(r.end - r.start for r in found) == len(b"".join(damaged)) and any(r.problem for r in found)


def test_repeated_passages_are_found_and_cut(spark, odd, empty):
    passage, line = prose(55), prose(8)
    texts = {1: prose(200), 2: f"{prose(90)} {passage} {prose(30)}", 3: f"{line}\n{prose(40)} {passage} {prose(70)}", 4: f"{line}\n{prose(150)}"}
    documents = spark.createDataFrame([(i, t, None, None) for i, t in texts.items()], DOCUMENTS)
    found = substrings.repeated_passages(documents)
    spans = {r["doc_id"]: r for r in found.collect()}
    assert set(spans) == {2, 3} and all(texts[i][s["start"] : s["end"]] in passage for i, s in spans.items())
    assert spans[2]["is_first"] and not spans[3]["is_first"] and spans[3]["first_doc_id"] == 2
    cut = {r["doc_id"]: r["text"] for r in substrings.without_copies(documents, found).collect()}
    assert cut == texts | {3: texts[3][: spans[3]["start"]] + texts[3][spans[3]["end"] :]}
    assert {r["doc_id"] for r in substrings.repeated_passages(odd).collect()} == {4, 5, 6}
    assert substrings.repeated_passages(empty).count() == 0


def test_gzip_members_may_hold_several_records():
    records = [warc.record_bytes(i, None, rng.randbytes(90_000), None, "2020-01-01T00:00:00Z") for i in range(30)]
    member = lambda parts: (z := zlib.compressobj(wbits=31)).compress(b"".join(parts)) + z.flush()
    ids = lambda found: [int(r.headers["warc-record-id"][10:-1]) for r in found if not r.problem]
    found = list(warc.read_records(io.BytesIO(member(records[:20]) + member(records[20:]))))
    assert ids(found) == list(range(30)) and not any(r.problem for r in found)
    records[7] = records[7][:500] + b"damage made up for the test" + records[7][527:]
    found = list(warc.read_records(io.BytesIO(member(records))))
    assert ids(found) == [i for i in range(30) if i != 7] and [r.problem for r in found if r.problem] == ["wrong payload digest"]


def test_a_common_line_does_not_break_a_passage(spark):
    start, end = prose(14), prose(14)
    for line in (prose(8), prose(40)):
        passage = f"{start} {line} {end}"
        texts = {1: f"{prose(60)} {line} {prose(60)}", **{i: f"{prose(40)} {passage} {prose(40)}" for i in (2, 3, 4)}}
        found = substrings.repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
        whole = {r["doc_id"]: r for r in found if r["first_doc_id"] == 2}
        assert set(whole) == {2, 3, 4} and [whole[i]["is_first"] for i in (2, 3, 4)] == [True, False, False]
        assert all(line in texts[i][r["start"] : r["end"]] for i, r in whole.items())
        # Only a line that is long enough to be a passage has rows of its own.
        assert {(r["doc_id"], r["is_first"]) for r in found if r["first_doc_id"] == 1} == (set() if len(line) < 100 else {(1, True), (2, False)})


def test_copies_are_found_word_for_word_in_their_first_document(spark, data_dir):
    parts = [prose(25) for _ in range(6)]
    texts = {i: " ".join(rng.choices(parts, k=rng.randint(1, 6))) for i in range(120)}  # partly in one, partly in another
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    corpus = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    for frame in (documents, corpus):
        texts = {r["doc_id"]: r["text"] or "" for r in frame.select("doc_id", "text").collect()}
        copies = substrings.repeated_passages(frame).where("not is_first").collect()
        assert len(copies) > 100
        for r in copies:
            assert r["first_doc_id"] < r["doc_id"] and r["end"] - r["start"] >= 100
            assert texts[r["doc_id"]][r["start"] : r["end"]] in texts[r["first_doc_id"]]


def test_a_cover_is_whole_and_smallest():
    for _ in range(500):
        pieces = sorted(((a := rng.randrange(12)), a + rng.randint(1, 6)) for _ in range(rng.randint(0, 7)))
        chosen = [(p["start"], p["end"]) for p in substrings.cover([{"start": a, "end": b} for a, b in pieces])]
        covered = lambda spans: {p for a, b in spans for p in range(a, b)}
        sizes = [n for n in range(len(pieces) + 1) if any(covered(some) == covered(pieces) for some in combinations(pieces, n))]
        assert set(chosen) <= set(pieces) and covered(chosen) == covered(pieces) and len(chosen) == min(sizes)


def test_windows_equal_a_direct_comparison(spark):
    texts = [" ".join(rng.choices(["ab", "cd", "ef g"], k=60)) for _ in range(40)] + [None, "", "short"]
    owner, start, end, digest, again = substrings._windows(texts, 30)
    spans = [texts[o][a:b] for o, a, b in zip(owner, start, end)]
    assert all(len(span) >= 30 for span in spans)
    # Equal texts at equal cuts have equal digests, others don't.
    by_digest = {}
    for span, d in zip(spans, digest):
        assert by_digest.setdefault(d, span) == span
    assert len(by_digest) == len(set(spans))
    seen = set()
    for o, span, a in zip(owner, spans, again):
        assert a == ((o, span) in seen)
        seen.add((o, span))
    alone = substrings._windows(texts[7:8], 30)
    assert set(alone[3]) == set(digest[owner == 7])


def test_a_very_common_chunk_is_split_among_tasks(spark):
    passage = prose(40)
    documents = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit(passage).alias("text")).repartition(8)
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
    }
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        assert substrings.repeated_passages(documents).count() == 3000
        found = substrings.shared_windows(documents, 100)
        assert len({r["doc_id"] for r in found.collect()}) == 3000
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in small:
            spark.conf.unset(key)


def test_chunks_cover_each_text_and_resist_insertions():
    texts = [None, "", "é" * 40, prose(300), "a"]
    owner, number, start, end, digest = substrings.chunk_texts(texts)
    for i, text in enumerate(texts):
        mine = owner == i
        assert "".join((text or "")[a:b] for a, b in zip(start[mine], end[mine])) == (text or "")
        assert number[mine].tolist() == list(range(mine.sum()))
    moved = substrings.chunk_texts(["inserted words " + texts[3]])[4]
    assert len(set(digest[owner == 3]) - set(moved)) <= 3
