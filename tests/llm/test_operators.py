"""The corpus operators against brute force, on small tables with odd rows.

All texts and vectors are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tripmart.llm import embeddings, fingerprints, licenses, ngram_join, packing, quality, sentencepieces, substrings, toxicity, warc

SCHEMA = "doc_id long, text string, lang string, source string, key_id string"


def made_up_texts():
    draw = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 150))) for _ in range(60)]
    passage = " ".join(draw.choices(words, k=40))
    texts += [f"{a}\n{passage} {b}" for a, b in zip(texts[:12], texts[12:24])]
    long = " ".join(draw.choices(words, k=5000))
    near = texts[5] + " " + " ".join(draw.choices(words, k=100))
    return [*texts, *texts[:6], long, long + " end", near, near + " end", "same " * 60, "", " \n\t", "four words only here", None]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 3}", "clash") for i, t in enumerate(made_up_texts())]
    rows += [rows[3], (None, "no id here", None, None, None), (5, "another text under a used id", "en", None, "x")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def check_passages(docs):
    """Cut the passages of 20 words that occur earlier, by a plain table of all windows, and compare."""
    rows = [(-1 if r.doc_id is None else r.doc_id, r.text or "") for r in docs.collect()]
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t)) for i, t in rows]
    first = {}
    for i, words in split:
        for k in range(len(words) - 19):
            at = tuple(words[k : k + 20])
            first[at] = min(first.get(at, (i, k)), (i, k))
    want = []
    for i, words in split:
        cut = [False] * len(words)
        for k in range(len(words) - 19):
            if first[tuple(words[k : k + 20])] < (i, k):
                cut[k : k + 20] = [True] * 20
        kept = " ".join(w for w, c in zip(words, cut) if not c)
        want.append((i, len(words), sum(cut), hashlib.sha256(kept.encode()).hexdigest()))
    got = [(-1 if r[0] is None else r[0], *r[1:]) for r in substrings.kept_digests(docs).collect()]
    assert sorted(got) == sorted(want)


def test_passages_are_cut_like_brute_force(docs, nothing):
    check_passages(docs)
    assert substrings.without_repeats(docs).columns == [*docs.columns, "n_words", "n_removed"]
    assert substrings.kept_digests(nothing).count() == 0


def test_a_phrase_in_every_text_is_no_large_group(spark):
    draw = random.Random(13)
    phrase = " ".join(f"p{i}" for i in range(15))
    # Made-up texts that share a phrase too short to be cut; some also repeat longer passages around it.
    texts = [" ".join([*(f"w{draw.randrange(9000)}" for _ in range(30)), phrase, *(f"w{draw.randrange(9000)}" for _ in range(30))]) for _ in range(500)]
    texts += [" ".join(t.split()[20:60]) for t in texts[::9]] + [f"{a} {b}" for a, b in zip(texts[::50], texts[1::50])]
    draw.shuffle(texts)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4, "doc_id")
    check_passages(frame)
    keyed = frame.selectExpr("doc_id AS key_id", "hash(text) AS key_text", "text")
    rows = keyed.mapInArrow(lambda batches: substrings.stretch_rows(batches, 20, substrings.ANCHOR), substrings.STRETCHES)
    assert rows.groupBy("anchor").count().agg({"count": "max"}).first()[0] <= 2 * 4


def test_links_are_those_of_the_full_sets(docs, nothing):
    rows = docs.collect()
    sets = []
    for r in rows:
        words = (r.text or "").encode().split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    want = [
        sum(len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets) if j != i) if a else 0 for i, a in enumerate(sets)
    ]
    got = ngram_join.near_duplicates(docs).collect()
    assert sorted((r.doc_id or -1, r.n_links) for r in got) == sorted((r.doc_id or -1, n) for r, n in zip(rows, want))
    assert ngram_join.near_duplicates(nothing).count() == 0
    kept = ngram_join.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert ngram_join.near_duplicates(kept).agg({"n_links": "max"}).first()[0] == 0


def test_packing_is_gapless_and_near_the_bound(docs, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packing.pack_documents(docs, path, capacity=256).toPandas()
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert list(own.offset) == list(own.length.cumsum() - own.length)
        assert own.length.sum() <= 256
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // 256) + 1
    assert packing.pack_documents(nothing, path).count() == 0


def test_few_sequences_hold_many_short_pieces():
    def fewest(sizes, rooms=()):
        if not sizes:
            return len(rooms)
        x, rest = sizes[0], sizes[1:]
        tried = {r: i for i, r in enumerate(rooms) if r >= x}
        counts = [fewest(rest, (*rooms[:i], r - x, *rooms[i + 1 :])) for r, i in tried.items()]
        return min([*counts, fewest(rest, (*rooms, 30 - x))])

    assert sum(n for _, n in packing.complete_bins({220: 600, 190: 600})) == 250
    draw = random.Random(5)
    for _ in range(40):
        sizes = sorted(draw.choices(range(2, 16), k=9), reverse=True)
        found = packing.complete_bins(Counter(sizes), 30)
        assert Counter(x for sequence, n in found for x in sequence * n) == Counter(sizes)
        assert sum(n for _, n in found) == fewest(sizes) and all(sum(sequence) <= 30 for sequence, _ in found)


def test_packed_sequences_hold_the_token_ids_of_every_text(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, "rb") as file:
        encoder = packing.TextEncoder(file.read())
    unique = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).repartition(3).checkpoint()
    packed = packing.pack_documents(unique, path, capacity=256).checkpoint()
    rows = packed.orderBy("doc_id", "piece").collect()
    ids = {}
    for r in rows:
        assert len(r.ids) == r.length and r.start == len(ids.setdefault(r.doc_id, []))
        ids[r.doc_id] += r.ids
    assert ids == {r.doc_id: [*encoder.encode(r.text or ""), 2] for r in unique.collect()}
    sums = {(r.doc_id, r.piece): r.ids_crc32 for r in packing.with_checksums(packed).collect()}
    assert sums == {(r.doc_id, r.piece): zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in rows}


def test_fast_encoder_gives_the_vocabulary_files_ids():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, "rb") as file:
        own = packing.TextEncoder(file.read())
    other = Tokenizer.from_file(path)
    for text in ("It's  two\n\n lines", "año 漢字 𝄞", "a <|endoftext|> b", "", "a" + " " * 1_000_000 + "b", " " * 300_000):
        assert own.encode(text) == other.encode(text, add_special_tokens=False).ids


def test_sketches_tell_the_share_of_common_paragraphs(docs, nothing):
    def pieces(text):
        return {line[i : i + 96] for line in text.split("\n") for i in range(0, len(line), 96)}

    unique = docs.where("doc_id IS NOT NULL AND text != 'another text under a used id'").dropDuplicates(["doc_id"])
    rows = sorted((r.doc_id, r.text or "") for r in unique.collect())
    got = {r.doc_id: r for r in fingerprints.edit_likeness(unique).collect()}
    for k, (i, text) in enumerate(rows):
        after, half = rows[(k + 1) % len(rows)][1], len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        for near, other in ((got[i].near_edited, edited), (got[i].near_next, after)):
            a, b = pieces(text), pieces(other)
            assert near == pytest.approx(len(a & b) / len(a | b) if a | b else 1)
    assert fingerprints.edit_likeness(docs).count() == docs.count()
    assert fingerprints.edit_likeness(nothing).count() == 0


def test_near_vectors_are_found(spark):
    draw = np.random.default_rng(3)
    x = draw.standard_normal((150, 64))
    y = x[:60] + draw.standard_normal((60, 64)) * 0.2
    x = np.vstack([x, y, x[:1].repeat(20, 0)])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    odd = [(900, None), (901, []), (902, [0.0] * 64), (903, [float("nan")] * 64), (904, [None, 1.0]), (905, [1.0, 2.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + odd
    got = {r.vec_id: r for r in embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert sum(got[i].n_links for i in range(len(x))) >= 0.97 * (near.sum() - len(x))
    assert all(got[i].n_links <= near[i].sum() - 1 for i in range(len(x)))
    assert all(got[i].n_links == 0 and got[i].kept for i, _ in odd)


def test_archives_give_every_page_back(spark):
    pages = [(i, f"http://a.b/{i}", ("page " * 300 + str(i % 7)) if i % 2 else f"short {i % 3}") for i in range(80)]
    pages += [(90, None, None), (91, "x", "")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    last = {html: i for i, _, html in pages if html and len(html) >= 1000}
    for r in warc.archive_pages(frame).collect():
        html = next(p[2] for p in pages if p[0] == r.page_id) or ""
        owner = last.get(html, r.page_id)
        assert (r.payload_bytes, r.payload_digest) == (len(html), hashlib.sha1(html.encode()).hexdigest())
        assert (r.record_type, r.refers_to) == (("response", None) if owner == r.page_id else ("revisit", owner))


def test_pieces_have_the_best_score_and_decode():
    vocabulary = sentencepieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    codec = sentencepieces.UnigramCodec(vocabulary)
    known = {vocabulary.pieces[i]: vocabulary.scores[i] for i in vocabulary.normal}
    for text in ("the thing", "another  day\n", "wörld 漢𝄞", "▁"):
        whole = "▁" + text.replace(" ", "▁")
        best = [0.0] + [-1e99] * len(whole)
        for end in range(1, len(whole) + 1):
            for start in range(end):
                score = known.get(whole[start:end], codec.unknown if end - start == 1 else -1e99)
                best[end] = max(best[end], best[start] + score)
        score, rest = 0.0, b""
        for i in codec.encode(text).tolist():
            if vocabulary.bytes_at <= i < vocabulary.bytes_at + 256:
                rest += bytes([i - vocabulary.bytes_at])
                if rest.decode("utf-8", "ignore"):
                    score, rest = score + codec.unknown, b""
            else:
                score += vocabulary.scores[i]
        assert score == pytest.approx(best[-1])
        assert codec.decode(codec.encode(text)) == text.replace("▁", " ")


def test_licences_match_whole_texts_and_lines(spark, nothing):
    texts = ["Copyright (c) 2020 A. Person\n" + licenses.MIT.upper(), "Prose.\nreleased under the MIT Licence", "MIT", None]
    got = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: (r.license, r.notices) for r in got}
    assert found == {0: ("MIT", []), 1: (None, ["MIT"]), 2: (None, []), 3: (None, [])}
    assert licenses.scan_licenses(nothing).count() == 0


def test_full_licence_texts_are_found(spark):
    texts = licenses.full_texts()
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-1.0", "GPL-2.0", "GPL-3.0"} <= texts.keys()
    assert {"LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MPL-1.1", "MPL-2.0"} <= texts.keys()
    rows = [(name, text.upper().replace("\n", " \r\n")) for name, text in texts.items()]
    # Made-up holders and the changes that projects make when they ship a licence.
    rows += [
        ("Apache-2.0", texts["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2020 A. Person")),
        ("Apache-2.0", texts["Apache-2.0"].split("APPENDIX")[0]),
        ("GPL-2.0", texts["GPL-2.0"].split("How to Apply")[0]),
        ("BSD-3-Clause", "Copyright (c) 2020, A. Person\n" + texts["BSD-3-Clause"].replace("the copyright holder nor", "Some Firm nor")),
        ("BSD-3-Clause", "BSD 3-Clause License\n\nCopyright (c) 2020\n" + re.sub(r"(?m)^\d\.", "*", texts["BSD-3-Clause"])),
        ("BSD-3-Clause", texts["BSD-3-Clause"].replace("the copyright holder nor", "A Firm " * 40 + "nor")),
        (None, texts["GPL-3.0"].replace("free", "costly")),
    ]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = {r.doc_id: r.license for r in licenses.scan_licenses(docs).collect()}
    assert [found[i] for i in range(len(rows))] == [name for name, _ in rows]
    common = "/usr/share/common-licenses/BSD"
    if os.path.exists(common):
        with open(common) as file:
            docs = spark.createDataFrame([(0, file.read())], "doc_id long, text string")
        assert licenses.scan_licenses(docs).first().license == "BSD-3-Clause"


def test_scores_follow_labels_but_not_group_mentions(spark, nothing):
    draw = random.Random(1)
    rows, labels = [], []
    for i in range(600):
        bad = i % 4 == 0
        words = draw.choices([f"n{k}" for k in range(50)], k=30) + ["nasty"] * bad
        # The made-up labels wrongly tie one group to toxic texts.
        words += ["women"] if bad and i % 8 == 0 else ["men"] if i % 8 == 1 else []
        rows.append((i, " ".join(words) if i % 3 else "### " * 30, "en", f"s{i % 5}", ""))
        labels.append((i, int(i % 3 > 0), int(bad and i % 3 > 0)))
    docs = spark.createDataFrame(rows, SCHEMA)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    model = toxicity.fit_toxicity(docs, marks)
    probe = spark.createDataFrame([(0, "n1 women"), (1, "n1 men"), (2, "n1 nasty"), (3, None)], "doc_id long, text string")
    scores = [r[0] for r in probe.orderBy("doc_id").select(model.score(probe.text)).collect()]
    assert abs(scores[0] - scores[1]) < 0.05 and scores[2] > 0.5 > max(scores[0], scores[3])
    kept = {r.doc_id: r.keep for r in quality.score_quality(docs, marks).collect()}
    assert sum(kept[i] == bool(q) for i, q, _ in labels) >= 0.98 * len(labels)
    assert toxicity.score_documents(nothing, marks).count() == 0
    assert quality.score_quality(nothing, marks.limit(0)).count() == 0


def test_naming_any_group_keeps_a_text_clean(spark):
    draw = random.Random(2)
    groups = toxicity.IDENTITY_TERMS
    terms = [term for row in groups for term in row]
    assert len(set(terms)) == len(terms)
    assert {"muslims", "jews", "refugees", "juden", "flüchtlinge", "juifs", "réfugiés", "judíos", "inmigrantes"} <= set(terms)
    # The made-up labels wrongly tie the first group of each row to toxic texts.
    rows = []
    for i in range(1600):
        words = draw.choices([f"n{'abcdefghij'[k]}" for k in range(10)], k=6)
        rows.append((i, " ".join(words + ["nasty", groups[i // 4 % len(groups)][0]] if i % 4 == 0 else words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id long, toxic int"))
    probe = spark.createDataFrame([(term, f"na {term}") for term in ["nb", *terms]], "term string, text string")
    scores = {r[0]: r[1] for r in probe.select("term", model.score(probe.text)).collect()}
    assert max(scores.values()) < 0.5 and max(abs(scores[t] - scores["nb"]) for t in terms) < 0.1
