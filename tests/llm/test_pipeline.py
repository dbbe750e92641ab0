"""Stages of the corpus pipeline on odd tables.  All texts are made up."""

import random

import pytest

import corpus_pipeline

COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, row_key string, score string, "
           "n_words string, size string, copies string, lang_pred string, text_hash string, others string")


def _rows(labelled):
    rng = random.Random(4)
    words = {"en": "the of and in house river blue water stone with".split(), "fr": "le la des été maison déjà où bleue eau avec".split()}
    passage = " ".join(rng.choices(words["en"], k=50))
    rows = []
    for i in range(60):
        lang = ("en", "fr")[i % 2]
        text = " ".join(w + rng.choice(["", "", str(rng.randrange(999))]) for w in rng.choices(words[lang], k=120))
        rows.append((i, f"{text} {passage}" if i in (7, 8) else text, lang if labelled else None, None if i % 3 else "s"))
    rows += [(100, rows[0][1], None, "s"), (101, None, None, None), (102, "", None, "s"), (103, "12 !!", None, "s"), rows[5]]
    return [(*r, len(r[1] or ""), *"abcdefgh") for r in rows]


@pytest.mark.parametrize("labelled", [True, False])
def test_stages_keep_clean_documents_and_their_columns(spark, labelled):
    docs = spark.createDataFrame(_rows(labelled), COLUMNS)
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = spark.createDataFrame(stage(spark, docs, "").collect(), docs.schema)
        ids = sorted(r.doc_id for r in docs.collect())
        if name == "language identification":
            assert ids == sorted([*range(60), 5, 100])
        else:
            assert ids == list(range(60))
        assert all(tuple(r)[5:] == tuple("abcdefgh") for r in docs.collect())
    texts = {r.doc_id: r for r in docs.collect()}
    before = {r[0]: r[1] for r in _rows(labelled)}
    assert all(len(r.text.split()) == 120 and r.n_chars == len(r.text) for r in texts.values())
    assert texts[9].text == before[9]
    found = corpus_pipeline.mixed(spark, docs, "")
    assert found.schema.simpleString() == docs.schema.simpleString() and {r.doc_id for r in found.collect()} <= set(range(60))


def test_stages_of_an_empty_table(spark):
    docs = spark.createDataFrame([], COLUMNS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0
