"""Words without overlaps, searches, archives and index changes against direct tests of all candidates."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from table_rows import rows

from wordcell.functions.text import normalize_text, quantity_phrases, whole_tokens
from wordcell.operators import cells as C
from wordcell.operators.files import plan_archives
from wordcell.operators.search import find_terms, one_edit_apart
from wordcell.operators.segment import PIECE_CHARS, Segmenter, best_cut
from wordcell.operators.tokenize import whole_word_counts
from wordcell.plans import files, records, tables

rng = random.Random(8)


def all_cuts(run, words):
    """Every way to cut a run into words and single characters."""
    if not run:
        yield []
    for n in range(1, len(run) + 1):
        if n == 1 or run[:n] in words:
            yield from ([run[:n], *rest] for rest in all_cuts(run[n:], words))


def occurrences(run, words):
    found = [(i + len(w), len(w)) for w in words for i in range(len(run)) if run.startswith(w, i)]
    return [end for end, _ in found], [n for _, n in found]


def test_the_best_cut_is_the_best_of_all():
    assert best_cut("我爱北京大学", *occurrences("我爱北京大学", ["北京", "北京大学", "大学"])) == ["我", "爱", "北京大学"]
    for _ in range(400):
        words = {"".join(rng.choices("甲乙丙", k=rng.randint(1, 4))) for _ in range(rng.randint(0, 6))}
        run = "".join(rng.choices("甲乙丙丁", k=rng.randint(0, 9)))
        rank = lambda cut: (sum(piece not in words for piece in cut), len(cut), [-len(piece) for piece in reversed(cut)])
        assert best_cut(run, *occurrences(run, words)) == min(all_cuts(run, words), key=rank)


def test_whole_words_share_no_character(spark):
    line = "北京大学end. win7 1,000 c++ a.b-, 北京大学生 ＷＩＮ7 1.5kg 1.5,3x 我"
    # The long run crosses the pieces in which runs are read.
    long = "".join(rng.choices(["北京", "大学", "生", "我"], k=PIECE_CHARS * 2))
    lines = spark.createDataFrame([(line,), (line,), (None,), ("",), (long,)], "line string")
    dictionary = spark.createDataFrame([("北京",), ("北京大学",), ("大学",), ("大学生",), ("北京",)], "word string")
    got = dict(map(tuple, whole_word_counts(lines, "line", Segmenter(dictionary)).collect()))
    pieces = best_cut(long, *occurrences(long, ["北京", "北京大学", "大学", "大学生"]))
    words = "北京大学 end win7 1,000 c++ a.b 北京 大学生 win7 1.5kg 1.5,3 x 我".split()
    assert got == Counter(words * 2 + pieces)
    assert sum(len(w) * n for w, n in got.items() if w[0] > "z") == 2 * 10 + len(long)
    single = dict(map(tuple, whole_word_counts(lines.limit(1), "line", Segmenter(None)).collect()))
    assert single["北"] == 2 and single["win7"] == 2


def test_segmentation_of_long_runs_equals_a_plain_search(spark):
    words = ["甲", "甲乙", "乙丙丁", "丁" * 9]
    runs = ["".join(rng.choices("甲乙丙丁戊", k=n)) for n in (1, 2, PIECE_CHARS, PIECE_CHARS + 1, 3000)] + ["丁" * 600]
    segmenter = Segmenter(spark.createDataFrame([(w,) for w in words], "word string"))
    found = segmenter.segment(spark.createDataFrame([(r,) for r in runs], "run string"), ["run"]).collect()
    assert {r["run"] for r in found} == set(runs)
    for r in found:
        spans = [(i, i + len(w)) for w in words for i in range(len(r["run"])) if r["run"].startswith(w, i)]
        covered = {p for a, b in spans for p in range(a, b)}
        free = "".join(c if i not in covered else " " for i, c in enumerate(r["run"]))
        assert sorted(r["words"]) == sorted(r["run"][a:b] for a, b in spans)
        assert (r["singles"], r["gaps"]) == (list(free.replace(" ", "")), free.split())


def test_quantities_equal_a_plain_scanner(spark):
    number = "(?:[0-9](?:[0-9,.]*[0-9])?|[一二两三四五六七八九十零百千万亿])+"
    scanner = re.compile(f"{number}(?:公里|公斤|人次|[个只条张本次年月日天人元米里斤])?")
    texts = ["".join(rng.choices("12,.三百个公里斤人次x ", k=rng.randint(0, 30))) for _ in range(2000)]
    texts += ["三百个 20公里 1,000元 3,百 ５人次", "一1" * 20_000 + "个"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string").select(normalize_text("t").alias("n"))
    for text, found in frame.select("n", quantity_phrases(F.col("n"))).collect():
        if len(text) < 1000:
            assert found == scanner.findall(text), text
        else:
            assert found == [text]


def test_terms_are_found_like_by_a_direct_search(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    terms = [r[0] for r in tables.dictionary_words(spark.read.parquet(f"{root}/segment_dict.parquet")).collect()]
    want = set()
    for r in tables.table_scan(spark, root).collect():
        for term in terms:
            at = bytes(r["value"]).find(term.encode())
            if at >= 0:
                want.add((term, bytes(r["row_key"]), r["family"], r["qualifier"], r["ts"], at))
    got = rows(tables.cell_text_search(spark, root))
    assert want and len(got) == len(want) and set(got) == want


def test_short_terms_and_malformed_values(spark):
    cell = lambda key, value: (key, "f", "q", 1, value)
    values = [b"", b"a", b"xab\xff", b"\xe4\xb8", "é中".encode(), b"abab"]
    cells = spark.createDataFrame([cell(bytes([i]), v) for i, v in enumerate(values)], C.CELL_SCHEMA)
    terms = spark.createDataFrame([("a",), ("ab",), ("中",), ("é中",), ("",), ("a",), (None,), ("abab",)], "term string")
    want = [(t, bytes([i]), v.find(t.encode())) for t in ("a", "ab", "中", "é中", "abab") for i, v in enumerate(values) if t.encode() in v]
    assert rows(find_terms(cells, terms), "term", "row_key", "first_at") == sorted(want, key=repr)
    assert find_terms(cells, terms.limit(0)).count() == 0


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (x != y))
    return row[-1]


def test_names_one_edit_apart_equal_a_comparison_of_all(spark, data_dir):
    names = sorted({"".join(rng.choices("aé中 ", k=rng.randint(0, 5))) for _ in range(250)})
    probes, known = names[::2], names[1::2]
    got = one_edit_apart(spark.createDataFrame([(n,) for n in probes], "name string"), spark.createDataFrame([(n,) for n in known], "suggestion string"))
    assert rows(got) == sorted(((p, n) for p in probes for n in known if edits(p, n) == 1), key=repr)

    root = f"{data_dir}/odd"
    scan = tables.table_scan(spark, root).where("family = 'information' and qualifier = 'name'").collect()
    borne = Counter()
    for r in scan:
        try:
            borne[bytes(r["value"]).decode()] += 1
        except UnicodeDecodeError:
            pass
    asked = {r["name"] for r in spark.read.parquet(f"{root}/student_records.parquet").collect()} - {None} - set(borne)
    want = [(p, n, borne[n]) for p in asked for n in borne if abs(len(p) - len(n)) < 2 and edits(p, n) == 1]
    assert rows(records.name_suggestions(spark, root)) == sorted(want, key=repr)


@pytest.mark.parametrize("group_rows", [100_000, 7])
def test_archives_hold_every_file_within_their_limit(spark, group_rows):
    lengths = [rng.choice([0, 0, 1, 40, 50, 51, 99, 100, 101, 500]) for _ in range(300)]
    plan = plan_archives(spark.createDataFrame([(f"/f{i}", n) for i, n in enumerate(lengths)], "path string, length long"), 100, group_rows)
    check_plan(plan.collect(), {f"/f{i}": n for i, n in enumerate(lengths)}, 100)


def check_plan(plan, lengths, limit):
    assert len(plan) == len(lengths) and {r["path"]: r["length"] for r in plan} == lengths
    archives = {}
    for r in sorted(plan, key=lambda r: (r["start_at"], r["length"])):
        assert r["start_at"] == archives.get(r["archive"], 0)
        archives[r["archive"]] = r["start_at"] + r["length"]
    files_in = Counter(r["archive"] for r in plan)
    assert all(size <= limit or files_in[archive] == 1 for archive, size in archives.items())
    assert len(archives) <= 2 * sum(lengths.values()) / limit + 1


def test_the_file_tree_is_packed(spark, data_dir):
    root = f"{data_dir}/odd"
    lengths = {r["path"]: r["length"] for r in files.file_inventory(spark, root).collect()}
    for limit in (128 << 20, 100_000):
        check_plan(files.archive_plan(spark, root, limit=limit).collect(), lengths, limit)


def test_delete_markers_hide_versions_in_any_order(spark):
    cell = lambda q, ts, value: (b"r", "f", q, ts, value)
    old = spark.createDataFrame([cell("a", 1, b"1"), cell("a", 5, b"5"), cell("b", 3, b"3")], C.CELL_SCHEMA)
    new = spark.createDataFrame([cell("a", 2, b"2"), cell("a", 3, b"3"), cell("c", 1, b"1")], C.CELL_SCHEMA)
    deletes = spark.createDataFrame([(b"r", "f", "a", 2), (b"r", "f", "a", 3), (b"r", "f", "c", 9), (b"x", "f", "a", 9)], "row_key binary, family string, qualifier string, ts long")
    want = [(b"r", "f", "a", 5, b"5"), (b"r", "f", "b", 3, b"3")]
    for target, batch in ((old, new), (new, old)):
        merged = C.merge_cells(target, batch, 3, deletes)
        assert rows(merged) == want and rows(C.merge_cells(merged, batch, 3, deletes)) == want
    assert rows(C.table_scan(C.without_deleted(old, deletes.limit(0)))) == want


def test_whole_tokens_take_the_longest_match(spark):
    texts = ["".join(rng.choices("1a,.#-", k=rng.randint(0, 9))) for _ in range(1500)]
    number, word = re.compile(r"[0-9](?:[0-9,.]*[0-9])?"), re.compile(r"[a-z0-9](?:[a-z0-9#&+.@_-]*[a-z0-9#+])?")
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    for text, found in frame.select("t", whole_tokens(F.col("t"))).collect():
        want, at = [], 0
        while at < len(text):
            matches = [m.group() for m in (number.match(text, at), word.match(text, at)) if m]
            if matches:
                want.append(max(matches, key=len))
            at += len(want[-1]) if matches else 1
        assert found == want, text


def test_ranking_takes_more_tasks_for_more_pairs(spark, monkeypatch):
    from wordcell.operators import search

    queries = spark.range(40).selectExpr("concat('q', id) as query", "'ab' as token")
    tokens = spark.range(50).selectExpr("id as line", "'ab' as token", "id % 5 + 1 as n")
    usual = rows(search.rank_rows(queries, tokens, "line", 3))
    monkeypatch.setattr(search, "_PAIRS_PER_TASK", 100)
    ranked = search.rank_rows(queries, tokens, "line", 3)
    assert ", 21), REPARTITION_BY_NUM" in ranked._jdf.queryExecution().executedPlan().toString()
    assert rows(ranked) == usual and len(usual) == 120
