"""The whole pipeline on small made-up documents, among them bad, repeated and contaminated ones."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

WORDS = "the of and to in that it was for on with as his they be at one have this from or had by".split()


def prose(seed: int, sentences: int = 12) -> str:
    pick = random.Random(seed)
    return " ".join(" ".join([*pick.choices(WORDS, k=4), *(f"word{pick.randrange(5000)}" for _ in range(6))]).capitalize() + "."
                    for _ in range(sentences))


@pytest.fixture
def folder(spark, tmp_path):
    item = prose(1000, 4)
    texts = {i: prose(i) for i in range(60)}
    texts |= {100: texts[1], 101: texts[2] + " End.", 102: prose(102, 2) + item, 103: None, 104: "", 105: "$$ ## " * 200}
    # Extra columns with names that the operators add themselves.
    rows = [(i, t, "web" if i % 3 else None, i, i * 2, "x") for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, source string, quality long, size long, n_words string"
                          ).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("item", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_stages_keep_clean_documents_and_all_columns(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in rows} <= set(range(60))
    assert len({r["doc_id"] for r in rows}) >= 50
    assert all((r["quality"], r["size"], r["n_words"]) == (r["doc_id"], r["doc_id"] * 2, "x") for r in rows)
    assert all(r["text"] == prose(r["doc_id"]) for r in rows)


def test_no_documents(spark, folder, tmp_path_factory):
    empty = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).isEmpty()
