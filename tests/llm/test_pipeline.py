"""The stages of the corpus pipeline on small tables. All texts are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, copies string"
WORDS = {
    "en": "the of and to in is that it was for on are with as they be at one have this from by hot but some what there we can out other were all your when up use word how said each she which do their time if will way about many then them would write like so these her long make thing see him two has look more day could go come did my sound no most number who over know water than call first people may down side been now find".split(),
    "de": "der die das und ist nicht ich sie es mit auf für eine dem von zu den sich des im werden auch ein aus bei nach wird wie einer haben oder aber vor zur bis mehr durch man noch nur über wenn unter schon zwischen wieder keine gegen vom können sehr hatte ihre seine alle wurde jahr zwei diese dann sein können müssen weil".split(),
}


def text(lang, seed, words=90):
    r = random.Random(seed)
    return ". ".join(" ".join(r.choices(WORDS[lang], k=10)).capitalize() for _ in range(words // 10)) + "."


def table(spark, rows):
    return spark.createDataFrame([(i, f"src{(i or 0) % 4}", lang, len(t or ""), t, "theirs") for i, lang, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, [(i, lang, text(lang, i)) for i, lang in enumerate(["en", "de"] * 40)]).checkpoint()


def ids(rows):
    return sorted(r.doc_id for r in rows.select("doc_id").collect())


def test_junk_goes_and_prose_stays(spark, docs):
    junk = table(spark, [(900, "en", "buy " * 80), (901, "en", None), (902, "en", ""), (903, "de", "*** $$$ " * 40)])
    assert ids(pipeline.keep_good(spark, docs.union(junk), "")) == ids(docs)


def test_languages_that_were_not_learned_go(spark, docs):
    r = random.Random(3)
    noise = " ".join("".join(r.choices("bcdfghjklmnpqrstvwxz", k=7)) for _ in range(80))
    others = table(spark, [(900, None, text("de", 900)), (901, None, "это совсем другой язык " * 20), (902, None, noise), (903, "en", "12 34"), (904, "en", None)])
    kept = pipeline.keep_known_languages(spark, docs.union(others), "")
    assert ids(kept) == [*ids(docs), 900]
    assert kept.where("doc_id = 900").first().lang == "de"


def test_one_document_of_near_copies_stays(spark, docs):
    first = docs.where("doc_id = 4").first().text
    copies = table(spark, [(900, "en", first), (901, "en", first.replace("the", "a", 2)), (902, "en", None), (None, "en", first), (3, "de", text("de", 3))])
    assert [r.doc_id for r in pipeline.keep_first_copies(spark, docs.union(copies), "").orderBy("doc_id").collect()] == [None, *ids(docs), 902]


def test_mixture_takes_documents_once_and_leaves_columns(spark, docs):
    mixed = pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns and {r.copies for r in mixed.collect()} == {"theirs"}
    assert len(set(ids(mixed))) == mixed.count() > 0


def test_stages_run_in_turn_and_on_an_empty_table(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/full/documents.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    out = pipeline.run(spark, f"{tmp_path}/full")
    assert out.where((F.size("ids") != F.col("n_tokens")) | (F.col("n_tokens") < 90)).isEmpty() and not out.isEmpty()
    assert pipeline.run(spark, f"{tmp_path}/none").isEmpty()
