"""Language identification: held-out accuracy, mixed texts and the best path."""

from __future__ import annotations

import itertools

import numpy as np

from feedloom.llm.languages import FEATURES, KINDS, LanguageModel, best_path, fit, identify, keep_identified, language_report


def test_held_out_accuracy(spark, tables_dir):
    labels = {r["doc_id"]: (r["lang"], r["text"]) for r in spark.read.parquet(f"{tables_dir}/documents.parquet").collect()}
    found = language_report(spark, tables_dir).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(labels)
    assert all((r["lang_pred"] == "und") == (not any(c.isalpha() for c in labels[r["doc_id"]][1] or "")) for r in found)
    held = [r for r in found if r["held_out"] and labels[r["doc_id"]][0] and r["lang_pred"] != "und"]
    assert sum(r["lang_pred"] == labels[r["doc_id"]][0] for r in held) >= 0.97 * len(held) > 0
    assert all(0 <= r["score"] <= 1 for r in found)


def test_spans_and_odd_texts(spark):
    english, german, russian = "the cat with the other thing ", "der Hund und die schöne Katze ", "это было очень давно "
    known = [(k, t * 20, lang) for k, (t, lang) in enumerate([(english, "en"), (german, "de"), (russian, "ru")] * 3)] + [(99, None, "en"), (98, "x", None)]
    model = fit(spark.createDataFrame(known, "id long, text string, lang string"))
    texts = [(1, english * 5 + german * 5), (2, russian), (3, None), (4, "12 + 3 × …"), (5, ""), (6, english * 3000)]
    documents = spark.createDataFrame([(*t, "x") for t in texts], "doc_id long, text string, spans string")
    found = {r["doc_id"]: r for r in identify(documents, model).collect()}
    assert [(s["first"], s["last"], s["lang"]) for s in found[1]["spans"]] == [(0, 30, "en"), (30, 60, "de")]
    assert {i: r["lang_pred"] for i, r in found.items()} == {1: "de", 2: "ru", 3: "und", 4: "und", 5: "und", 6: "en"}
    assert identify(documents.limit(0), model).collect() == []
    assert {r["lang_pred"] for r in identify(documents, fit(spark.createDataFrame([], "id long, text string, lang string"))).collect()} == {"und"}


def test_letters_of_every_script_count(spark):
    own = {"en": "the cat and the dog", "hy": "կատուն և շունը տանն են", "ka": "კატა და ძაღლი სახლში", "km": "ឆ្មា និង ឆ្កែ នៅផ្ទះ", "my": "ကြောင် နှင့် ခွေး", "am": "ድመት እና ውሻ ቤት", "ff": "𞤨𞤵𞤤𞤢𞤪 𞤬𞤵𞤤𞤬𞤵𞤤𞤣𞤫"}
    known = spark.createDataFrame([(k, text * 5, lang) for k, (lang, text) in enumerate(own.items())], "id long, text string, lang string")
    documents = spark.createDataFrame([*own.items(), ("und", "😀 … 12 ×")], "doc_id string, text string")
    found = identify(documents, fit(known)).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {lang: lang for lang in [*own, "und"]}


def test_words_of_an_unlisted_script_compete():
    cherokee, adlam, latin = "ᏣᎳᎩ ᎦᏬᏂᎯᏍᏗ".encode(), "𞤨𞤵𞤤𞤢𞤪".encode(), b"word"
    model = LanguageModel(["a", "b"], np.random.default_rng(2).integers(0, 9, (2, FEATURES + KINDS)))
    data = np.frombuffer(b" ".join([cherokee, adlam, latin]), np.uint8)
    _, scores, weights = model.word_scores(data, np.array([0, len(data)]))
    assert (scores != 0).all() and (weights > 0).all()


def test_best_path_beats_every_other():
    rng = np.random.default_rng(3)
    for _ in range(60):
        counts = rng.integers(0, 6, 4)
        scores = rng.normal(0, 2, (counts.sum(), 3))
        labels, at = best_path(scores, counts, 1.5), 0
        value = lambda own, path: sum(own[t, s] for t, s in enumerate(path)) - 1.5 * sum(a != b for a, b in zip(path, path[1:], strict=False))
        for n in counts:
            own = scores[at : at + n]
            assert np.isclose(value(own, labels[at : at + n]), max(value(own, p) for p in itertools.product(range(3), repeat=n)))
            at += n


def test_documents_without_letters_go(spark):
    documents = spark.createDataFrame([(k, f"the word {k}", "en") for k in range(20)] + [(50, "123", "en"), (51, None, None)], "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in keep_identified(documents).collect()) == list(range(20))


def test_lettered_documents_stay_without_labels_or_ids(spark):
    rows = [(k, f"the word {k}", None) for k in range(20)] + [(None, "one more", None), (None, "12", None), (3, "3", None), (50, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted((tuple(r) for r in keep_identified(documents).collect()), key=str) == sorted(rows[:21], key=str)
