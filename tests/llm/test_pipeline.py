import hashlib
from collections import Counter

import pytest
from pyspark import RDD

import corpus_pipeline
from revisit.llm import queries
from revisit.sources import scratch
from tests.llm.corpora import EDGE_CASE_TEXTS, row_counts, make_df, read_table_rows
from tests.llm.test_minhash import brute_force_dedup


def test_each_stage_processes_previous_stage_output(spark, folders):
    data_dir = folders["sample"]
    dfs = [queries.table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        dfs.append(scratch.stage(stage(spark, dfs[-1], data_dir)))
    for df in dfs[1:-1]:
        assert (
            df.dtypes == dfs[0].dtypes
            and row_counts(df).keys() <= row_counts(dfs[0]).keys()
        )
    filtered, exact_deduped, near_deduped = (
        dict(stage_df.select("doc_id", "text").collect()) for stage_df in dfs[1:4]
    )
    mixed, encoded = (df.collect() for df in dfs[4:])

    assert all(
        (row["doc_id"] in filtered) == row["quality"]
        for row in read_table_rows(data_dir, "labels")
    )
    assert set(exact_deduped) == set(
        {text: n for n, text in sorted(filtered.items())}.values()
    )
    assert set(near_deduped) == {
        n for n, _, _, is_canonical in brute_force_dedup(exact_deduped) if is_canonical
    }
    assert len(near_deduped) < len(exact_deduped) < len(filtered)
    copies = Counter(row.doc_id for row in mixed)
    assert copies.keys() <= near_deduped.keys() and set(copies.values()) == {1, 2}
    n_words = sum(len(text.split()) for text in near_deduped.values())
    assert sum(len(row.text.split()) for row in mixed) == pytest.approx(
        1.5 * n_words, rel=0.05
    )
    assert Counter((row.doc_id, row.decoded_sha256) for row in encoded) == Counter(
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest()) for row in mixed
    )


@pytest.mark.parametrize("texts", [(), EDGE_CASE_TEXTS], ids=["empty", "odd"])
def test_pipeline_handles_edge_case_and_empty_inputs(spark, tmp_path, texts):
    rows = [(n if n != 7 else None, text, None) for n, text in enumerate(texts)] * 2
    documents_df = make_df(spark, rows, "doc_id long, text string, source string")
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, [], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in encoded} == (
        {4, 6, None, 8, 9, 10, 11} if texts else set()
    )


def test_pipeline_does_not_start_python_rdd_workers(spark, tmp_path, monkeypatch):
    rows = [(n, f"text number {n % 6}", "web") for n in range(12)]
    documents_df = make_df(spark, rows, "doc_id long, text string, source string")
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = make_df(spark, [(n, 1) for n in range(12)], "doc_id long, quality int")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    def fail_on_rdd_use(*_, **__):
        pytest.fail("a stage runs Python over an RDD")

    monkeypatch.setattr(RDD, "mapPartitionsWithIndex", fail_on_rdd_use)
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in encoded} == set(range(6, 12))
