import runpy
import sys

from starlens.sources.store import TableStore


def test_corpus_job_prints_and_saves_result(spark, sample_data, monkeypatch, capsys):
    store = TableStore(spark)
    command = [
        "document_licenses",
        sample_data,
        "--output-dir",
        store.path,
        "--save-as",
        "found",
    ]
    monkeypatch.setattr(sys, "argv", ["starlens.llm", *command])
    runpy.run_module("starlens.llm", run_name="__main__")
    assert "base_labels" in capsys.readouterr().out
    assert store.read("found").count() == 200
