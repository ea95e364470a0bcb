"""Every stage of the corpus pipeline in turn, on odd rows made up for this test."""

from __future__ import annotations

import random

import pytest

from tripmart.llm import queries

SCHEMA = """doc_id long, text string, lang string, source string, n_chars long, key_id int, key_text string, starts int,
stops int, cut string, others int, document int, node string, length int, score double, quality double, digest string"""


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """``documents`` and ``labels`` in which ``nasty`` marks toxic texts and ``###`` junk."""
    draw = random.Random(4)
    folder = str(tmp_path_factory.mktemp("corpus"))
    words = [f"{a}{b}" for a in "bcdfghklm" for b in "aeiou"]
    passage = " ".join(draw.choices(words, k=60))
    texts, labels = [], []
    for i in range(500):
        text = " ".join(draw.choices(words, k=80))
        toxic, junk = i % 5 == 0, i % 5 == 1
        if i % 10 == 2:
            text = f"{text} no{i} {passage}"
        texts.append(text + " nasty" if toxic else "### " * 60 if junk else text)
        labels.append((i, int(not junk), int(toxic)))
    texts += [texts[3]] * 40 + [None, "", "a" + " " * 1_000_000 + "b", "x" * 300_000, passage]
    clash = (1, "clash", 2, 3, "clash", 4, 5, "clash", 6, 0.5, 0.5, "clash")
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), *clash) for i, t in enumerate(texts)]
    rows += [rows[3], (None, None, None, None, None, *[None] * len(clash)), (7, "a second text under one id", None, None, 1, *clash)]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_keep_clean_rows_and_all_columns(spark, folder):
    docs = queries.table(spark, folder, "documents")
    texts = {r.doc_id: r.text for r in docs.where("doc_id != 7").collect()}
    kept = docs
    for stage in (queries.without_toxic, queries.without_junk, queries.without_copies, queries.without_passages):
        kept = stage(spark, kept, folder).checkpoint()
        assert kept.columns == docs.columns
    rows = {r.doc_id: r for r in kept.collect()}
    clean = {i for i in range(500) if i % 5 > 1}
    assert clean <= rows.keys()
    assert not any(i % 5 < 2 for i in rows if i is not None and i < 500)
    assert not any(500 <= i < 540 for i in rows if i is not None)
    # The common passage stays in the first document that has it.
    first = min(i for i in clean if i % 10 == 2)
    assert rows[first].text == texts[first]
    assert {len(rows[i].text.split()) for i in clean if i % 10 == 2 and i != first} == {81}
    assert all(rows[i].text == texts[i] for i in clean if i % 10 != 2 and i != 7)
    assert {r.cut for i, r in rows.items() if i is not None} == {"clash"}
    packed = queries.sequences(spark, kept, folder)
    assert {r[0] for r in packed.select("doc_id").distinct().collect()} == rows.keys()
