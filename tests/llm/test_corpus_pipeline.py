import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starlens.llm.tables import read_table
from starlens.sources.folders import materialize
from tests.llm.support import (
    DOCS,
    replace_random_words,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import read_records, rows


@pytest.fixture(scope="module")
def planted(medium_data) -> dict[int, str]:
    """Synthetic test cases based on clean English documents with their word order reversed."""
    labels = read_records(medium_data, "labels")
    clean_ids = {
        label["doc_id"] for label in labels if label["quality"] and not label["toxic"]
    }
    documents = read_records(medium_data, "documents")
    tokenized_docs = (
        d["text"].split()
        for d in documents
        if d["doc_id"] in clean_ids and d["lang"] == "en"
    )
    a, b, c, *_ = (words[::-1][:200] for words in tokenized_docs if len(words) >= 200)
    return {
        5000: " ".join(a),
        5001: "1234 5678 !!!",
        5002: " ".join([*c[:90], "stupid idiot", *c[90:], "pathetic worthless moron"]),
        5003: " ".join(a),
        5004: replace_random_words(" ".join(a), 1, 2),
        5005: " ".join([*b[:100], *a[70:130], *b[100:]]),
        5006: " ".join(b),
    }


def test_each_stage_processes_previous_stage_output(spark, frame, medium_data, planted):
    cases = [(doc_id, text) for doc_id, text in planted.items() if doc_id != 5006]
    docs_df = read_table(spark, medium_data, "documents")
    docs_df = docs_df.unionByName(
        frame(DOCS, cases + make_edge_case_documents()), allowMissingColumns=True
    )
    docs_df = with_conflicting_columns(docs_df)
    stage_outputs = {}
    schema = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, medium_data))
        assert docs_df.dtypes == schema
        stage_outputs[name] = dict(
            rows(
                docs_df.filter(F.col("doc_id").isin(*planted)).select("doc_id", "text")
            )
        )

    assert list(stage_outputs["language_id"]) == [5000, 5002, 5003, 5004, 5005]
    assert list(stage_outputs["toxicity"]) == [5000, 5003, 5004, 5005]
    assert list(stage_outputs["jaccard_join"]) == [5000, 5005]
    assert stage_outputs["substring_dedup"] == {
        5000: planted[5000],
        5005: planted[5006],
    }
    assert (
        docs_df.count() > 700
        and docs_df.filter("NOT n_chars <=> length(text)").isEmpty()
    )
    chunks_df = corpus_pipeline.pack(spark, docs_df, medium_data)
    assert rows(chunks_df.filter("start = 0").select("doc_id")) == rows(
        docs_df.select("doc_id")
    )


def test_full_pipeline_packs_most_documents(spark, sample_data):
    chunks_df = corpus_pipeline.run(spark, sample_data)
    coverage_df = chunks_df.groupBy("doc_id").agg(
        F.expr("sum(length) = max(doc_tokens) AS whole")
    )
    assert 130 < coverage_df.count() < 189 and coverage_df.filter("NOT whole").isEmpty()
    sequences_df = corpus_pipeline.training_sequences(spark, sample_data)
    lengths_df = chunks_df.groupBy("sequence_id").sum("length")
    assert rows(sequences_df.select("sequence_id", "tokens")) == rows(lengths_df)


def test_empty_tables(spark, sample_data, data_folder):
    names = ("documents", "labels")
    tables = {name: read_table(spark, sample_data, name).limit(0) for name in names}
    assert rows(corpus_pipeline.run(spark, data_folder(**tables))) == []
