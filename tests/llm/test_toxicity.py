"""Tests for toxicity classification. Made-up words stand in for real insults."""

import numpy as np
import pyarrow as pa
import pytest

from starlens.llm.queries import toxicity_scores
from starlens.llm.tables import read_table
from starlens.llm.toxicity import drop_toxic, fit, score_toxicity, train_toxicity
from starlens.llm.training import collect_training_sample, is_held_out
from tests.llm.support import DOCS, generate_text
from tests.support import rows

LABELS = "doc_id bigint, toxic int"
INSULTS = ("grumblewort", "snarfblatt", "dunderklop")


@pytest.fixture(scope="module")
def model(frame):
    def make_text(n: int) -> str:
        insults = f"{INSULTS[n % 3]} {INSULTS[n // 3 % 3]}" if n % 4 == 0 else ""
        return (
            f"{generate_text(n, 20 + n % 200)} {insults} {generate_text(1000 + n, 30)}"
        )

    labels = [(n, int(n % 4 == 0)) for n in range(600)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (900, 1),
    ]
    return train_toxicity(
        frame(DOCS, [(n, make_text(n)) for n in range(600)]), frame(LABELS, labels)
    )


def test_ranks_held_out_documents_without_label_leakage(
    spark, medium_data, data_folder
):
    docs, labels = (
        read_table(spark, medium_data, name) for name in ("documents", "labels")
    )
    scores = toxicity_scores(spark, medium_data)
    held_out = scores.where("held_out").join(labels, "doc_id").toPandas()
    toxic, clean = (held_out[held_out.toxic == label] for label in (1, 0))
    assert (toxic.score.to_numpy()[:, None] > clean.score.to_numpy()).mean() > 0.85
    assert toxic.predicted.mean() > 0.7 and clean.predicted.mean() < 0.02

    flipped = labels.withColumn(
        "toxic", labels.toxic.bitwiseXOR(is_held_out().cast("int"))
    )
    data_dir = data_folder(
        documents=docs.select("doc_id", "text").repartition(3), labels=flipped
    )
    relabelled_scores = toxicity_scores(spark, data_dir)
    assert dict(rows(relabelled_scores.select("doc_id", "score"))) == pytest.approx(
        dict(rows(scores.select("doc_id", "score")))
    )


def test_detects_unseen_misspellings_through_shared_subwords(model):
    texts = [
        "you GRUMBLEWURT snarfblat",
        "a dunderkl0p, a xsnarfblatts",
        "you are a fine fellow",
    ]
    assert (model.score(pa.array(texts)) >= 0.7).tolist() == [True, True, False]


def test_detects_insults_at_end_of_long_text(model):
    filler = generate_text(-1, 60_000)
    scores = model.score(pa.array([filler, f"{filler} snarfblatt dunderklop"]))
    assert scores[0] < 0.3 and scores[1] > 0.9


def test_detects_rare_insult_with_large_toxic_vocabulary():
    common = [generate_text(n % 10, 80) for n in range(300)]
    rare = [INSULTS[0]] * 15
    clean = [generate_text(1000 + n, 80) for n in range(315)]
    model = fit(pa.array(common + rare + clean), np.repeat([1, 0], 315))
    scores = model.score(pa.array([f"you {INSULTS[0]}", "you are a fine fellow"]))
    assert scores[0] > 0.9 and scores[1] < 0.3
    assert len(model.subwords) > 10_000


def test_edge_case_rows_are_non_toxic_and_columns_are_preserved(
    frame, odd_docs, no_docs, model
):
    toxic_docs = frame(DOCS, [(50, "snarfblatt grumblewort")])
    assert rows(drop_toxic(odd_docs.unionByName(toxic_docs, True), model)) == rows(
        odd_docs
    )
    scored = score_toxicity(odd_docs, model, "label")
    assert scored.columns == odd_docs.columns
    assert scored.where("(label BETWEEN 0 AND 0.3) IS NOT TRUE").isEmpty()
    assert rows(drop_toxic(no_docs, model)) == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 0), (4, 0)], 0), ([(1, 1)], 1)]
)
def test_score_is_constant_with_fewer_than_two_classes(frame, odd_docs, labels, score):
    scores = train_toxicity(odd_docs, frame(LABELS, labels)).score(
        pa.array(["one", None])
    )
    assert scores.tolist() == pytest.approx([score] * 2, abs=0.01)


def test_training_sample_is_bounded_and_balanced(spark):
    skewed = spark.range(20_000).selectExpr(
        "id", "int(id % 50 = 0) AS label", "space(99) AS text"
    )
    row_limited = collect_training_sample(skewed, 400, 10**9)
    byte_limited = collect_training_sample(skewed, 400, 20_000)
    assert (
        350 <= len(row_limited) <= 400
        and 0.4 < row_limited["label"].to_numpy().mean() < 0.6
    )
    assert 150 <= len(byte_limited) <= 250
