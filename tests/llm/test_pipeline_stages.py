"""Stages of the corpus pipeline on small tables."""

import os

import pytest

import corpus_pipeline
from spreadlog.session import checkpoint_root, list_subfolders


def test_one_copy_of_a_widely_copied_text_stays(spark):
    copied = "a story that many sites carry\n---\nwith a second line of its own"
    rows = [(i, copied, f"site{i}") for i in range(12)]
    rows += [(20 + i, f"page {i} has words of its own\nAll rights reserved.", f"site{i}") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    cleaned = corpus_pipeline.drop_boilerplate(spark, docs, "")
    assert {r.text for r in cleaned.filter("doc_id >= 20").collect()} == {f"page {i} has words of its own" for i in range(12)}
    kept = corpus_pipeline.keep_one_of_near_copies(spark, cleaned, "")
    assert [r.text for r in kept.filter("doc_id < 20").collect()] == [copied]


def test_the_right_rows_go_when_files_are_split_anew(spark, resplit, monkeypatch):
    write, cut = resplit
    docs = write([(i, f"text {i}") for i in range(80)], "doc_id long, text string")
    monkeypatch.setattr(corpus_pipeline, "cut", cut)
    kept = corpus_pipeline._without(docs, lambda rows: rows.filter("text like '%7'"))
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(80) if i % 10 != 7]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
@pytest.mark.parametrize("rows", [0, 30])
def test_all_stages(spark, tmp_path, rows):
    words = "one two three four five six seven eight nine ten eleven twelve"
    texts = [None, "123", f"it said {words} and more", *(f"text {i} " + " ".join(f"w{i * j % 97}x" for j in range(20, 60)) for i in range(rows))]
    docs = [(i, t, "en" if i % 2 else None, f"s{i % 3}", len(t or "")) for i, t in enumerate(texts[: rows + 3 if rows else 0])]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("a", words)] if rows else [], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(range(3, rows + 3) if rows else [])


def test_only_the_last_result_is_kept_while_stages_run(spark, tmp_path, monkeypatch):
    spark.createDataFrame([(1, "text")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    present = lambda: [n for n in list_subfolders(spark, f"{checkpoint_root(spark)}/spreadlog/llm") if n.startswith("kept-stage")]
    before, seen = len(present()), []

    def stage(spark, docs, data_dir):
        seen.append(len(present()) - before)
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(f"kept stage {i}", stage) for i in range(4)])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 1
    assert seen == [0, 1, 1, 1] and len(present()) - before == 1
