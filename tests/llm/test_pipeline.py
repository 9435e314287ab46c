"""The pipeline's stages one by one, on documents made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from incomelens.llm import packing, tokens

#: Made-up sentences in three languages; the secret is made up too.
SENTENCES = {
    "en": "the people of the town were walking to the market when the weather changed and they had to wait for the others",
    "es": "los vecinos del pueblo caminaban hacia el mercado cuando cambió el tiempo y tuvieron que esperar a los demás",
    "fr": "les habitants de la ville marchaient vers le marché quand le temps a changé et ils ont dû attendre les autres",
}
SECRET = "password = Zk39fQx7Lm2VtR8w"


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(4)
    mixed = lambda lang: " ".join(draw.choices(SENTENCES[lang].split(), k=80))
    rows = [(i, mixed(lang), lang) for i, lang in enumerate(["en", "es", "fr"] * 20)]
    passage = mixed("en")
    rows += [
        (100, " ".join(SENTENCES.values()), None), (101, "xq zkvw pqrj hhgt wqzx kjhq zzxv bnmq wrtp lkjh gfds", None), (102, "12 34", None), (103, None, None),
        (104, rows[0][1], "en"), (105, rows[0][1] + " again", "en"),
        (106, f"{mixed('en')} {passage}", "en"), (107, f"{passage} {mixed('en')}", "en"), (108, f"{mixed('en')} {SECRET}", "en"),
    ]
    return spark.createDataFrame([(i, t, lang, "made up", len(t or "")) for i, t, lang in rows], "doc_id long, text string, lang string, source string, n_chars long")


def test_every_stage_decides_and_keeps_the_rest(spark, docs):
    stages, before = dict(corpus_pipeline.STAGES), {r.doc_id: r for r in docs.collect()}
    kept = stages["language"](spark, docs, "").checkpoint()
    assert kept.schema.names == docs.schema.names
    assert set(before) - {r.doc_id for r in kept.collect()} == {101, 102, 103}

    unique = stages["near copies"](spark, kept, "").checkpoint()
    assert {r.doc_id for r in kept.collect()} - {r.doc_id for r in unique.collect()} == {104, 105}

    cut = stages["repeated passages"](spark, unique, "").checkpoint()
    texts = {r.doc_id: r.text for r in cut.collect()}
    assert len(texts) == unique.count()
    assert {i for i, t in texts.items() if t != before[i].text} == {107}
    assert len(texts[107].split()) == 80

    masked = stages["secrets"](spark, cut, "").checkpoint()
    after = {r.doc_id: r for r in masked.collect()}
    assert {i for i, r in after.items() if r.text != texts[i]} == {108} and "Zk39" not in after[108].text
    assert all(r.n_chars == len(r.text) for r in after.values())

    placed = stages["packing"](spark, masked, "").collect()
    found = {i: [] for i in after}
    for r in sorted(placed, key=lambda r: (r.doc_id, r.start)):
        found[r.doc_id] += r.ids
        assert r.offset + len(r.ids) <= packing.SEQUENCE
    ranks = tokens.vocabulary()
    assert found == {i: [*tokens.encode(ranks, r.text).tolist(), packing.END] for i, r in after.items()}


def test_no_documents(spark, docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), "").count() == 0
