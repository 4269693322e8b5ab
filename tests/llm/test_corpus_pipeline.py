"""The stages take effect on what they should, leave the rest alone and keep the documents' columns."""

import random

import pytest
from table_rows import rows

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)
# The extra columns have names that the operators use themselves.
DOCUMENTS = "doc_id long, text string, lang string, n_chars long, document string, key long, found long, blob string, component long"
rng = random.Random(11)


def prose(n: int) -> str:
    return " ".join("".join(rng.choices(["ba", "ko", "ri", "tu", "en", "os", "ly", "ma"], k=rng.randint(2, 4))) for _ in range(n))


ITEM = prose(30)


def documents(spark, texts):
    """Documents of ``(doc_id, text)``; every other column follows from the two or is null."""
    return spark.createDataFrame([(i, t, None, None if t is None else len(t), "d", i, 1, None, 7) for i, t in texts], DOCUMENTS)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [(1, ITEM), (1, ITEM), (2, "ba"), (3, ""), (None, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_toxic_documents_go(spark, root):
    ordinary = [(i, prose(40) + (" vile rotten" if i % 5 == 0 else "")) for i in range(600)]
    odd = [(None, "a rotten vile lot"), (None, "a fine lot"), (700, None), (701, ""), (702, "\n"), (1, "a fine lot"), (1, "a fine lot")]
    docs = documents(spark, ordinary + odd)
    kept = STAGES["toxicity"](spark, docs, root)
    assert kept.dtypes == docs.dtypes
    assert rows(kept, "doc_id", "text") == sorted([(i, t) for i, t in ordinary + odd if "vile" not in (t or "")], key=repr)


def test_one_near_duplicate_stays(spark, root):
    text, other = prose(300), prose(300)
    docs = documents(spark, [(5, text), (3, text), (3, text), (None, text), (8, None), (7, ""), (9, " \n"), (None, other), (None, other)])
    kept = STAGES["near duplicates"](spark, docs, root)
    assert kept.dtypes == docs.dtypes
    assert rows(kept, "doc_id", "text") == sorted([(3, text), (7, ""), (None, other)], key=repr)


def test_benchmark_copies_go(spark, root):
    clean = [(1, prose(50)), (1, None), (None, ""), (None, prose(9)), (2, "ba"), (2, "ba")]
    docs = documents(spark, [*clean, (1, f"{prose(9)} {ITEM.upper()}"), (None, ITEM), (4, ITEM.replace(" ", ", ")), (4, ITEM)])
    kept = STAGES["benchmark decontamination"](spark, docs, root)
    assert kept.dtypes == docs.dtypes and rows(kept, "doc_id", "text") == sorted(clean, key=repr)


def test_secrets_are_blotted_out(spark, root):
    secret = "password = hunter2hunter2"  # made up for the test
    docs = documents(spark, [(1, f"x {secret} y"), (None, f"x {secret} y"), (2, None), (3, ""), (3, "plain"), (3, "plain")])
    clean = STAGES["secrets"](spark, docs, root)
    assert clean.dtypes == docs.dtypes and clean.count() == 6
    for row in clean.collect():
        assert "hunter2" not in (row["text"] or "") and row["n_chars"] == (None if row["text"] is None else len(row["text"]))
    assert rows(clean.where("doc_id > 1"), "doc_id", "text") == [(2, None), (3, ""), (3, "plain"), (3, "plain")]


def test_every_document_is_encoded(spark, root):
    texts = [(1, "Plain words, 北京 😀"), (1, "Plain words, 北京 😀"), (2, None), (3, ""), (None, "x")]
    encoded = STAGES["token ids"](spark, documents(spark, texts), root)
    assert rows(encoded, "doc_id", "decoded") == sorted([(i, t or "") for i, t in texts], key=repr)
    assert all(bool(row["ids"]) == bool(row["decoded"]) for row in encoded.collect())


def test_no_documents_give_none(spark, root):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), root).count() == 0, name


def test_all_stages_in_turn(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, counts = docs.dtypes, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root).checkpoint()
        assert docs.dtypes == columns, name
        counts.append(docs.count())
    toxic, near, benchmark, secrets = (a - b for a, b in zip(counts, counts[1:]))
    assert toxic > 0 and near > 0 and benchmark > 0 and secrets == 0
    assert rows(corpus_pipeline.run(spark, root), "doc_id") == rows(docs, "doc_id")
