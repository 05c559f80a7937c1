"""The stages of the corpus pipeline over made-up documents with odd ids and clashing columns."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, secrets string, kinds string, found string, doc string, row string, text_hash string"
)
SECRET = "password: hunter2hunter2"  # made up


@pytest.fixture(scope="module")
def documents(spark):
    draw = random.Random(8)
    english = ["the", "house", "on", "hill", "was", "very", "old", "and", "they", "with", "which", "their"]
    german = ["das", "haus", "auf", "dem", "und", "nicht", "sehr", "alt", "mit", "ihrer", "wurde", "über"]
    texts = {i: (" ".join(draw.choices(english if i % 2 else german, k=80)), "en" if i % 2 else "de") for i in range(40)}
    rows = [(i, t, lang if i % 5 else None, f"s{i % 3}") for i, (t, lang) in texts.items()]
    near = texts[1][0].rsplit(" ", 1)[0] + " end"
    rows += [(7, near, "en", "s0"), (None, near + " again", "en", "s1"), (None, f"Eine eigene Zeile über {SECRET} und mehr", "de", None)]
    rows += [(90, None, None, "s0"), (91, "", "en", "s0"), (92, "123 !", "en", "s0")]
    return spark.createDataFrame([(*r, len(r[1] or ""), *"abcdef") for r in rows], SCHEMA).coalesce(1)


def test_stages(spark, documents):
    named = pipeline.identify_language(spark, documents, "").cache()
    assert named.columns == documents.columns
    assert named.count() == 43 and {r.lang for r in named.where("doc_id < 40 and doc_id % 10 = 5").collect()} == {"en"}
    alone = pipeline.remove_near_duplicates(spark, named, "").cache()
    found = [(r.doc_id, r.text) for r in alone.collect()]
    # Both near copies of document 1 go, though another row with the id 7 stays; so does another null id.
    assert len(found) == 41 and [k for k, _ in found].count(7) == 1 and [k for k, _ in found].count(None) == 1
    masked = pipeline.mask_secrets(spark, alone, "").cache()
    assert masked.columns == documents.columns and masked.count() == 41
    text = masked.where("doc_id is null").first()
    assert "hunter2" not in text.text and text.text.startswith("Eine eigene Zeile") and text.n_chars == len(text.text)
    assert {tuple(r)[5:] for r in masked.collect()} == {tuple("abcdef")}
    mixed = pipeline.mix_sources(spark, masked, "").cache()
    assert mixed.columns == documents.columns and 0 < mixed.count() <= 3 * 41
    encoded = pipeline.encode(spark, mixed, "")
    assert encoded.count() == mixed.count() and encoded.where("n_tokens < 5").count() == 0


def test_run_over_a_folder(spark, documents, tmp_path):
    documents.write.parquet(f"{tmp_path}/full/documents.parquet")
    documents.limit(0).write.parquet(f"{tmp_path}/empty/documents.parquet")
    assert pipeline.run(spark, f"{tmp_path}/full").count() > 10
    assert pipeline.run(spark, f"{tmp_path}/empty").count() == 0
