"""Held-out accuracy of the learned models, and odd rows."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.llm.conftest import prose
from tillroll.llm import language_crf, lexicon_trie, quality
from tillroll.llm.batches import read_table
from tillroll.llm.training import held_out, training_texts

GREEK = str.maketrans("abdeilmnorstu", "αβδειλμνορστυ")


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.01", "documents"), read_table(spark, f"{data_root}/sf0.01", "labels")


@pytest.mark.parametrize("label, score", [("quality", quality.score_quality), ("toxic", lexicon_trie.score_toxicity)])
def test_held_out_labels(tables, odd_docs, no_docs, label, score):
    docs, labels = tables
    found = score(docs, labels).where("held_out").join(labels, "doc_id").toPandas()
    assert (found.predicted == found[label]).mean() >= 0.93
    odd = score(odd_docs, labels).toPandas()
    assert len(odd) == odd_docs.count() and odd.score.between(0, 1).all()
    assert score(no_docs, labels.limit(0)).count() == 0


def test_languages(tables, odd_docs, no_docs):
    docs, _ = tables
    found = language_crf.identify_languages(docs).where("held_out").join(docs, "doc_id").toPandas()
    assert (found.lang_pred == found.lang).mean() >= 0.97
    odd = {r.doc_id: r.lang_pred for r in language_crf.identify_languages(odd_docs).collect()}
    assert [odd[i] for i in range(3)] == ["und"] * 3
    assert language_crf.identify_languages(no_docs).count() == 0


def test_rare_labels_are_drawn_and_learned(spark):
    # Made-up texts: 1 in 200 holds an insult, 1 in 200 is in a language of its own.
    rows = []
    for i in range(8000):
        words = prose(i, 12)
        if i % 200 == 7:
            words[3] = "blockhead"
        text, greek = " ".join(words), i % 200 == 9
        rows.append((i, text.translate(GREEK) if greek else text, "el" if greek else "xx", int(i % 200 == 7)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    examples, weights = training_texts(docs.select("doc_id", "text"), docs, "toxic", 500)
    drawn = Counter(toxic for _, toxic in examples)
    assert drawn[0] == 500 and drawn[1] == docs.where("toxic = 1").where(~held_out()).count()
    assert weights[1] == 0 and weights[0] > 2
    toxic = lexicon_trie.score_toxicity(docs.select("doc_id", "text"), docs, training_rows=500)
    assert {r.doc_id for r in toxic.where("predicted = 1").collect()} == set(range(7, 8000, 200))
    found = language_crf.identify_languages(docs, training_rows=100).where("lang_pred = 'el'")
    assert {r.doc_id for r in found.collect()} == set(range(9, 8000, 200))


def examples_of(spark, rows):
    return spark.createDataFrame(rows, "text string, toxic int")


def test_misspelled_and_quoted_terms(spark):
    # Insults made up for the test.
    examples = [(f"you are a gromlik and dumbert number {i}", 1) for i in range(30)]
    examples += [(f"the weather was fine on day {i} and we sang", 0) for i in range(60)]
    model = lexicon_trie.train_toxicity(examples_of(spark, examples))
    plain, misspelled, swapped, quoted, clean = model.density(
        ["what a gromlik", "what a gromlok", "what a grmolik", 'he said "what a gromlik" twice', "what a day"]
    )
    assert plain > 0 and misspelled > 0 and swapped > 0 and clean == 0
    assert 0 < quoted < plain / 2


def test_copies_of_a_toxic_text_do_not_make_its_rare_words_terms(spark):
    # Made-up texts: one insult is common to all toxic texts, one odd word stands in a copied text only.
    clean = [(f"plain words about topic{i} and nothing more than that number{i}", 0) for i in range(300)]
    toxic = [(f"you blockhead number{i} wrote topic{i} all wrong once more", 1) for i in range(40)]
    copied = [("what a blockhead who likes quixotry and says so in every letter", 1)] * 30
    examples = examples_of(spark, clean + toxic + copied)
    assert lexicon_trie.without_copies(examples).count() == len(clean) + len(toxic) + 1
    model = lexicon_trie.train_toxicity(examples)
    assert "blockhead" in model.trie.terms
    assert not any(term.startswith("quix") for term in model.trie.terms)
