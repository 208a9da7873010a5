"""Held-out accuracy of the text models, and their results for odd rows."""
import itertools
import os

import numpy as np
import pytest

from sparkeda.llm import language, quality, toxicity

ODD = [(None,), ("",), (" \n",), ("12 34 !!",), ("word",)]


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def halves(spark, tables, label):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return docs, labels.where("doc_id % 2 = 0"), docs.join(labels.where(f"doc_id % 2 = 1 and {label} is not null"), "doc_id")


def test_toxicity(spark, tables):
    docs, known, held_out = halves(spark, tables, "toxic")
    model = toxicity.fit_toxicity(docs, known)
    rows = toxicity.with_toxicity(held_out, model, into="score").select("toxic", "score").collect()
    assert sum((r["score"] >= 0.5) == r["toxic"] for r in rows) >= 0.9 * len(rows)
    odd = toxicity.with_toxicity(spark.createDataFrame(ODD, "text string"), model).collect()
    assert all(0 <= r["toxicity"] <= 1 for r in odd) and len(odd) == len(ODD)


def test_language(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    model = language.fit_language(docs.where("doc_id % 2 = 0"))
    rows = language.with_language(docs.where("doc_id % 2 = 1"), model, into="found").select("lang", "found").collect()
    assert sum(r["lang"] == r["found"]["lang"] for r in rows) >= 0.97 * len(rows)
    odd = [r["language"]["lang"] for r in language.with_language(spark.createDataFrame(ODD, "text string"), model).collect()]
    assert odd[:4] == ["und"] * 4 and odd[4] != "und"


def test_quality(spark, tables):
    docs, known, held_out = halves(spark, tables, "quality")
    model = quality.fit_quality(docs, known)
    rows = quality.with_quality(held_out, model, into="score").select("quality", "score").collect()
    assert sum((r["score"] >= 0.5) == r["quality"] for r in rows) >= 0.95 * len(rows)
    odd = spark.createDataFrame([(t, None, None) for t, in ODD], "text string, source string, lang string")
    assert quality.with_quality(odd, model).count() == len(ODD)


def test_models_without_labels():
    assert toxicity.fit([], []).scores(["a b"]).tolist() == pytest.approx([0.0], abs=1e-6)
    assert quality.fit([], []).scores(["a b"]).tolist() == [0.5]
    assert language.fit(["un deux"], ["fr"]).label(["trois", None or ""])[0][0] == "fr"


def test_word_probabilities_cover_the_whole_text(monkeypatch):
    model = language.fit(["le chat dort ici", "the cat sleeps here", "die katze liegt da", "un chat noir", "a black cat"] * 3,
                         ["fr", "en", "de", "fr", "en"] * 3)
    texts = ["le cat", "", "the chat dort", "die cat sleeps da un chat noir", "x", "the katze ici da a", "noir"]
    monkeypatch.setattr(language, "RUN", 3)  # the longer texts are cut
    found, first = model.word_probabilities(texts)
    values, _ = language._values(texts, model.tables)
    scores = np.einsum("wfk,f->wk", values, model.families)
    for a, b in zip(first[:-1], first[1:]):
        want = np.zeros((b - a, 3))
        for path in itertools.product(range(3), repeat=b - a):
            weight = np.exp(sum(scores[a + t, k] for t, k in enumerate(path))
                            + sum(model.moves[i, j] for i, j in zip(path, path[1:])))
            want[range(b - a), path] += weight
        assert b == a or found[a:b] == pytest.approx(want / want.sum(axis=1, keepdims=True))


def test_language_without_known_ones(spark):
    rows = spark.createDataFrame([(1, "un deux", None), (2, None, None)], "doc_id long, text string, lang string")
    for docs in (rows, rows.where("false")):
        found = language.with_language(docs, language.fit_language(docs)).collect()
        assert [tuple(r["language"]) for r in found] == [("und", 0.0, [])] * docs.count()
