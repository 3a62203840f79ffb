import random
from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, col, length, lit

import corpus_pipeline
from tests.llm.building import documents, generate_text
from tickflow.llm.stages import StageStore
from tickflow.session import create_local_dataframe


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a synthetic corpus with one case per stage, and return its directory and the expected output texts."""
    rng = random.Random(10)
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    clean_texts = {doc_id: generate_text(rng, 150) for doc_id in range(40)}
    junk_texts = {
        doc_id: generate_text(rng, 80).upper().replace(" ", "!!! ")
        for doc_id in range(40, 60)
    }
    passage, benchmark_text, first_text, second_text = (
        generate_text(rng, n_words) for n_words in (55, 25, 90, 90)
    )
    cases = {
        100: clean_texts[3],
        101: clean_texts[4].replace(" ", "\n", 2).capitalize(),
        102: f"{passage} {first_text}",
        103: f"{passage}\n{second_text}",
        104: passage,
        105: f"{generate_text(rng, 50)} {benchmark_text} {generate_text(rng, 50)}",
    }
    docs_df = documents(
        spark, list((clean_texts | junk_texts | cases).items()), "lang", "source"
    )
    docs_df.withColumn("n_chars", length("text").cast("long")).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id in clean_texts)) for doc_id in range(0, 60, 2)]
    create_local_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    create_local_dataframe(
        spark, [(1, benchmark_text)], "item_id long, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return corpus_dir, clean_texts | {102: first_text, 103: second_text}


def test_pipeline_applies_every_stage(spark, planted, tokenizer):
    corpus_dir, expected = planted
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    assert {row.doc_id: tokenizer.decode(row.ids) for row in rows} == expected
    assert all(row.round_trips and row.n_tokens == len(row.ids) for row in rows)


def test_failed_run_resumes_after_last_completed_stage(
    spark, planted, folder, monkeypatch
):
    calls = []

    def first_stage(spark, docs, sf_dir):
        calls.append("first")
        return docs.where("doc_id < 3")

    def second_stage(spark, docs, sf_dir):
        calls.append("second")
        return docs.where(
            assert_true(lit(calls.count("second") > 1)).isNull() & (col("doc_id") > 0)
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(SparkRuntimeException):
        corpus_pipeline.run(spark, planted[0], folder)
    assert sorted(
        row.doc_id for row in corpus_pipeline.run(spark, planted[0], folder).collect()
    ) == [1, 2]
    assert calls == ["first", "second", "second"]
    with pytest.raises(ValueError, match="holds the stages of"):
        StageStore(spark, folder, source="other tables")


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, planted, odd_rows, name, stage
):
    docs_df = documents(
        spark, odd_rows, "score", "row", "n_removed", "others", "ids", "a.b"
    )
    docs_df = docs_df.withColumn("n_chars", length("text").cast("long"))
    result_df = stage(spark, docs_df, planted[0])
    rows = result_df.collect()
    assert (
        Counter([7])
        <= Counter(row.doc_id for row in rows)
        <= Counter(doc_id for doc_id, _ in odd_rows)
    )
    if name == "bpe":
        assert len(rows) == len(odd_rows) and all(row.round_trips for row in rows)
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert all(row[2:-1] == tuple(docs_df.columns[2:-1]) for row in rows)
        assert all(
            row.n_chars == (None if row.text is None else len(row.text)) for row in rows
        )
    assert stage(spark, docs_df.limit(0), planted[0]).count() == 0
