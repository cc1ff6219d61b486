import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starlens.llm import language_id
from starlens.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from starlens.llm.queries import document_languages
from starlens.llm.tables import read_table
from starlens.llm.training import is_held_out
from tests.llm.support import DOCS, generate_text, with_conflicting_columns
from tests.support import rows

SENTENCES = {
    "the weather is rather nice this morning": "en",
    "they thought that nothing was the matter": "en",
    "das Wetter ist heute nicht schön und sehr kühl": "de",
    "sie dachten, dass sich nichts geändert hätte": "de",
    "сегодня утром очень хорошая погода": "ru",
    "они думали, что ничего не случилось": "ru",
}


@pytest.fixture(scope="module")
def model(frame):
    labelled = [*SENTENCES.items(), ("no label", None), (None, "xx"), ("123", "yy")]
    docs = frame(f"{DOCS}, lang string", [(n, *row) for n, row in enumerate(labelled)])
    return train_language_model(with_conflicting_columns(docs))


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_data, data_folder
):
    docs = read_table(spark, medium_data, "documents")
    result = document_languages(spark, medium_data)
    held_out = result.where("held_out").join(docs, "doc_id").toPandas()
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98
    assert held_out.score.between(0, 1).all() and result.count() == docs.count()

    relabelled = docs.withColumn(
        "lang", F.when(is_held_out(), "xx").otherwise(docs.lang)
    )
    relabelled_result = document_languages(
        spark, data_folder(documents=relabelled.repartition(3))
    )
    assert rows(relabelled_result.drop("score")) == rows(result.drop("score"))


def test_matches_kernel_ridge_regression_when_all_texts_are_landmarks():
    def char_ngrams(text: str) -> set[str]:
        text = re.sub(r"[\W\d_]+", " ", f" {text} ".lower())
        return {text[i : i + n] for n in range(1, 5) for i in range(len(text) - n + 1)}

    def kernel(texts: list[str]) -> np.ndarray:
        pairs = [[(char_ngrams(a), char_ngrams(b)) for b in SENTENCES] for a in texts]
        return np.array(
            [[len(a & b) / (len(a) * len(b)) ** 0.5 for a, b in row] for row in pairs]
        )

    inputs = ["Nothing is nicer!", "sehr schön, sehr schön", "погода"]
    labels = [*SENTENCES.values()]
    targets = np.array(
        [[label == language for language in ("de", "en", "ru")] for label in labels]
    )
    dual = np.linalg.solve(
        kernel(list(SENTENCES)) + language_id.RIDGE_PENALTY * np.eye(6), targets
    )
    fitted = language_id.fit(pa.array(list(SENTENCES)), labels)
    outputs = language_id.kernel_product(pa.array(inputs), fitted.grams, fitted.weights)
    np.testing.assert_allclose(outputs, kernel(inputs) @ dual, atol=1e-5)


def test_texts_without_letters_are_undetermined(odd_docs, no_docs, model):
    assert model.languages == ("de", "en", "ru")
    predictions = identify_languages(odd_docs, model, "label").collect()
    for row in predictions:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert row.label.lang in (model.languages if has_letter else ["und"])
        assert (0 < row.label.score <= 1) == has_letter
    assert (
        len(predictions) == odd_docs.count()
        and rows(identify_languages(no_docs, model)) == []
    )


def test_long_text_is_not_truncated(model):
    (prediction,) = model.predict(
        pa.array(["1, " * 200_000 + "очень хорошая погода"])
    ).to_pylist()
    assert prediction["lang"] == "ru"


def test_filter_drops_unknown_scripts_and_unselected_languages(frame, model):
    texts = ["this is the thing", "das ist nicht schön", "漢字かな交じり文", "?!", None]
    docs = with_conflicting_columns(frame(DOCS, list(enumerate(texts))))
    assert rows(filter_by_language(docs, model)) == rows(docs.where("doc_id < 2"))
    assert rows(filter_by_language(docs, model, ["de"])) == rows(
        docs.where("doc_id = 1")
    )


def test_filter_keeps_text_mixing_known_languages(frame, model):
    mixed_docs = frame(
        DOCS, [(1, "the weather is rather nice, das Wetter ist nicht schön")]
    )
    assert identify_languages(mixed_docs, model).first().language.score < 0.7
    assert filter_by_language(mixed_docs, model).count() == 1


def test_untrained_model_predicts_undetermined_and_keeps_all_rows(frame):
    docs = frame(f"{DOCS}, lang string", [(1, generate_text(1, 9), None)])
    untrained = train_language_model(docs)
    assert rows(identify_languages(docs, untrained).select("language.*")) == [
        ("und", 0.0)
    ]
    assert rows(filter_by_language(docs, untrained)) == rows(docs)
