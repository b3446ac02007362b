import random

import pytest

import corpus_pipeline
from tests.llm.made_up import make_documents, prose, with_conflicting_columns

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
OTHER_SYLLABLES = "zy qx jö çw ñy xz øq".split()


def write_corpus(spark, corpus_dir, docs, labels, benchmark_items):
    with_conflicting_columns(make_documents(spark, docs, SCHEMA)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    spark.createDataFrame(benchmark_items, "item_id bigint, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )


def test_each_stage_drops_only_expected_documents(spark, tmp_path, tokenizers):
    rng = random.Random(0)
    benchmark_text = prose(rng, 30)
    texts = {
        doc_id: prose(rng, 80) if doc_id % 2 else prose(rng, 80, OTHER_SYLLABLES)
        for doc_id in range(100)
    }
    texts[100] = prose(rng, 40_000)
    # "grulk" is a synthetic insult.
    drops_by_stage = {
        "language_id": {200: None, 201: "", 202: "12 + 34"},
        "toxicity": {
            doc_id: f"grulk {prose(rng, 40)} grulk {prose(rng, 9)}"
            for doc_id in range(300, 330)
        },
        "near_dedup": {400: texts[1], 401: f"{texts[3]} more"},
        "decontamination": {500: f"{prose(rng, 50)} {benchmark_text} {prose(rng, 50)}"},
        "byte_bpe": {},
    }
    docs = [
        (doc_id, text, "aa" if doc_id % 2 or doc_id > 99 else "bb", None, None)
        for doc_id, text in texts.items()
    ]
    docs += [
        (doc_id, text, None, "web", 1)
        for expected_drops in drops_by_stage.values()
        for doc_id, text in expected_drops.items()
    ]
    docs += [docs[5], (None, prose(rng, 30), "aa", None, None)]
    labels = (
        [(doc_id, 0) for doc_id in range(80)]
        + [(doc_id, 1) for doc_id in range(300, 320)]
        + [(None, None)]
    )
    write_corpus(spark, tmp_path, docs, labels, [(1, benchmark_text), (None, None)])

    result = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()
    remaining_ids = {row[0] for row in docs}
    input_dtypes = spark.read.parquet(f"{tmp_path}/documents.parquet").dtypes
    assert [name for name, _ in corpus_pipeline.STAGES] == list(drops_by_stage)
    for name, expected_drops in drops_by_stage.items():
        remaining_ids -= set(expected_drops)
        stage_df = spark.read.parquet(f"{tmp_path}/out/{name}")
        assert {
            row.doc_id for row in stage_df.select("doc_id").collect()
        } == remaining_ids
        assert stage_df.dtypes == input_dtypes or name == "byte_bpe"
    assert len(result) == len(remaining_ids) and all(
        row.round_trip and row.n_tokens == len(row.token_ids) for row in result
    )


@pytest.mark.usefixtures("tokenizers")
def test_handles_empty_input(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
