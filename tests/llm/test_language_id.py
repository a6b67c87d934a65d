from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pytest

from riskloom.llm import crf, language_id
from riskloom.llm.language_id import LanguageModel, TrainingConfig
from riskloom.llm.queries import fit_language_model
from riskloom.sources.tables import read_table
from tests.support import collect_column, data_dir


@pytest.fixture(scope="module")
def docs(spark):
    return read_table(spark, data_dir("sf0.001"), "documents")


@pytest.fixture(scope="module")
def model(docs):
    return fit_language_model(docs)


@pytest.fixture(scope="module")
def unseen(docs) -> dict[str, str]:
    """Return a 40-word excerpt per language from held-out documents."""
    rows = (
        docs.where("crc32(string(doc_id)) % 4 = 2 AND n_chars > 600")
        .orderBy("doc_id")
        .collect()
    )
    return {row.lang: " ".join(row.text.split()[-40:]) for row in rows}


@pytest.mark.parametrize("lane_words", [1, 2, 3, 128])
def test_forward_backward_matches_brute_force_enumeration(monkeypatch, lane_words):
    monkeypatch.setattr(crf, "LANE_WORDS", lane_words)
    rng = np.random.default_rng(5)
    scores = rng.normal(size=(3, 8))
    transitions = 3 * rng.normal(size=(3, 3))
    start_mask = np.isin(np.arange(8), [0, 5, 6])
    marginals = np.zeros((3, 8))
    transition_counts = np.zeros((3, 3))
    total_weight = 0
    for labels in product(range(3), repeat=8):
        pairs = [
            pair
            for pair, is_start in zip(pairwise(labels), start_mask[1:])
            if not is_start
        ]
        weight = np.exp(
            scores[labels, range(8)].sum() + sum(transitions[pair] for pair in pairs)
        )
        marginals[labels, range(8)] += weight
        np.add.at(transition_counts, tuple(zip(*pairs)), weight)
        total_weight += weight
    lattice = crf.Lattice(scores, start_mask, transitions)
    assert np.allclose(lattice.marginals(), marginals / total_weight)
    assert np.allclose(lattice.expected_transitions(), transition_counts / total_weight)


def test_detects_language_switch_boundaries(model, corpus, unseen):
    text = f"😀 {unseen['fr']} {unseen['de']} {unseen['fr']}"
    prediction = model.identify(corpus([text])).first()
    assert [span.lang for span in prediction.spans] == ["fr", "de", "fr"]
    assert (
        prediction.spans[0].start == 2
        and abs(prediction.spans[1].start - text.index(unseen["de"])) < 20
    )
    assert prediction.lang_pred == "fr" and prediction.score == pytest.approx(
        2 / 3, abs=0.04
    )
    assert (model.transitions.argmax(axis=1) == np.arange(4)).all()


def test_prediction_uses_full_text_of_long_documents(model, corpus, unseen):
    text = f"{unseen['en']} " * 1_000 + f"{unseen['es']} " * 3_000
    assert (
        model.identify(corpus([text, "x" * 100_000]))
        .orderBy("doc_id")
        .first()
        .lang_pred
        == "es"
    )


def test_texts_without_letters_are_undetermined(model, corpus):
    predictions = (
        model.identify(corpus([None, "", "12 + 3 — €", "́", "漢"]))
        .orderBy("doc_id")
        .collect()
    )
    assert [tuple(row[1:]) for row in predictions[:4]] == [("und", 0.0, [])] * 4
    assert predictions[4].lang_pred in model.languages and 0 < predictions[4].score <= 1


def test_filter_drops_mixed_and_unwanted_languages(model, corpus, unseen):
    docs = corpus([unseen["en"], unseen["de"], " ".join(unseen.values()), None, "404"])
    assert collect_column(model.keep(docs), "doc_id", "doc_id") == [0, 1]
    assert collect_column(model.keep(docs, wanted=["de"]), "doc_id", "doc_id") == [1]


def test_model_is_independent_of_held_out_labels_and_partitioning(docs, model):
    relabelled_df = docs.selectExpr(
        "doc_id", "text", "if(crc32(string(doc_id)) % 4 = 2, 'xx', lang) AS lang"
    )
    refitted = fit_language_model(relabelled_df.repartition(5))
    assert refitted.languages == model.languages and np.array_equal(
        refitted.weights, model.weights
    )


def test_save_and_load_preserves_predictions(spark, docs, model, tmp_path):
    model.save(spark, f"{tmp_path}/languages.npz")
    reloaded = LanguageModel.load(spark, f"{tmp_path}/languages.npz")
    assert reloaded.identify(docs).collect() == model.identify(docs).collect()


def test_training_sample_is_bounded_and_includes_rare_languages(spark):
    docs = spark.range(9_000).selectExpr(
        "id AS doc_id", "repeat('ab ', 99) AS text", "if(id < 3, 'xx', 'en') AS lang"
    )
    sample = language_id._sample_documents(
        docs, TrainingConfig(documents_per_language=50, excerpt_chars=40)
    ).to_pandas()
    assert sample.lang.value_counts().to_dict() == {"en": 50, "xx": 3} and set(
        sample.text.str.len()
    ) == {40}


def test_fit_handles_one_or_zero_languages(table):
    docs = table(
        [(1, "some words", "en"), (2, "more", None), (3, "7", "fr")],
        "doc_id int, text string, lang string",
    )
    monolingual_model, empty_model = (
        LanguageModel.fit(df, TrainingConfig(epochs=2))
        for df in (docs, docs.where("doc_id > 1"))
    )
    assert collect_column(monolingual_model.identify(docs), "lang_pred", "doc_id") == [
        "en",
        "en",
        "und",
    ]
    assert (
        collect_column(empty_model.identify(docs), "lang_pred", "doc_id") == ["und"] * 3
    )
    assert collect_column(empty_model.keep(docs), "doc_id", "doc_id") == [1, 2]
