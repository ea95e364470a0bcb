"""Exact duplicates, fill-in-the-middle texts and periodic runs against brute force.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripmart.llm import exact, fill_middle, periodic

SCHEMA = "doc_id long, text string, key_id string, runs int, at int, digest string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(11)
    texts = [" ".join(draw.choices("abcdefgh", k=draw.randint(1, 60))) for _ in range(80)]
    texts += [t.replace(" ", "\n", 2) for t in texts[:30]] + [t + "  " for t in texts[:15]] + texts[:9]
    texts += ["hot text " * 3] * 700 + [None, "", " \n", "año 漢字 𝄞 x", "a<P>b", "x<", "longer words stand here, 12 of them"]
    texts += [" ".join(f"w{i}" for i in range(9)) + " same" * 40, "one two three " * 20 + "one two", "long " * 5000]
    rows = [(i * 3 % 1009, t, "clash", 1, 2, "x") for i, t in enumerate(texts)]
    return [*rows, (None, "no id", None, None, None, None), (None, "no id", None, None, None, None), rows[4]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def equal_texts(rows):
    groups = {}
    for doc_id, text, *_ in rows:
        bare = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups.setdefault(bare, []).append((-len(text or ""), -1 if doc_id is None else doc_id))
    return sorted(
        (doc_id, min(group)[1], len(group), sha(bare)) for bare, group in groups.items() for _, doc_id in group
    ), len(groups)


@pytest.mark.parametrize("digest", [exact.sha256, lambda text: F.crc32(text.cast("binary")) % 7])
def test_copies_are_those_of_the_full_texts(spark, docs, rows, tmp_path, digest):
    path = str(tmp_path / "documents.parquet")
    docs.repartition(3).write.parquet(path)
    found = exact.exact_duplicates(spark, path, digest=digest).collect()
    want, groups = equal_texts(rows)
    assert sorted((-1 if r[0] is None else r[0], -1 if r[1] is None else r[1], r[2], r[4]) for r in found) == want
    assert sum(r.kept for r in found) == groups


def test_new_files_meet_the_remembered_texts(spark, docs, nothing, rows, tmp_path):
    path, state = str(tmp_path / "documents.parquet"), str(tmp_path / "state")
    nothing.write.parquet(path)
    assert exact.exact_duplicates(spark, path, state).count() == 0
    for part in (docs.where("doc_id % 2 = 0"), docs.where("doc_id % 2 = 1 OR doc_id IS NULL")):
        part.coalesce(1).write.mode("append").parquet(path)
        found = exact.exact_duplicates(spark, path, state)
        assert sum(r.copies for r in exact.known_texts(spark, state).collect()) == found.count()
    assert sorted((r[0] or 0, r[2]) for r in found.collect()) == sorted((max(a, 0), c) for a, _, c, _ in equal_texts(rows)[0])


def test_middles_move_and_texts_come_back(docs, nothing, rows):
    made = fill_middle.fill_in_middle(docs)
    texts = {r.doc_id: r for r in made.collect()}
    digests = {r.doc_id: r for r in fill_middle.with_digests(made).collect()}
    forms = set()
    for doc_id, text, *_ in rows:
        text, got = text or "", texts[doc_id]
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
        h = [int(sha(f"1:{'' if doc_id is None else doc_id}")[i : i + 8], 16) for i in (0, 8, 16, 24)]
        a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            want = ("plain", None, None, text)
        elif h[3] % 100 < 20:
            want = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            want = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (got.n, got.form, got.prefix_chars, got.middle_chars, got.output) == (len(units), *want)
        assert (digests[doc_id].output_sha256, digests[doc_id].restored_sha256) == (sha(got.output), sha(text))
        forms.add(got.form)
    assert forms == {"plain", "psm", "spm"} and made.count() == len(rows)
    assert fill_middle.with_digests(fill_middle.fill_in_middle(nothing)).count() == 0


def runs_of(words, min_words=24, min_repeats=3):
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i < len(words) - period and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                length = i - start + period
                if length >= max(min_words, min_repeats * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_of_made_up_texts_are_found():
    draw = np.random.default_rng(5)
    smallest = periodic.first_reach(24, 3)
    assert smallest == 16
    for k in range(150):
        words = draw.integers(0, 2 + k % 5 * 20, draw.integers(0, 600)).astype(np.int32)
        for _ in range(k % 4):
            a, p = draw.integers(0, len(words) + 1), draw.integers(1, 120)
            piece = np.resize(words[a : a + p], draw.integers(1, 500)) if a < len(words) else words[:0]
            words = np.concatenate([words[:a], piece, words[a:]]).astype(np.int32)
        found = {}
        for reach, centre, tile in periodic.tiles(words, smallest):
            for period, start, stop in periodic.fragments(reach, centre, tile, 1 if reach == smallest else reach // 2):
                found.setdefault(period, set()).update(range(start, stop))
        got = []
        for period, places in found.items():
            places = np.array(sorted(places))
            for part in np.split(places, np.flatnonzero(np.diff(places) > 1) + 1):
                if len(part) + period >= max(24, 3 * period):
                    got.append((int(part[0]), len(part) + period, period))
        assert sorted(got) == runs_of(words.tolist())


def test_collapsed_texts_keep_the_first_period(docs, nothing, rows):
    got = {r.doc_id: r for r in periodic.run_digests(docs).collect()}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_of(words) if len(words) < 5000 else [(0, 5000, 1)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        want = (len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2])
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in sorted(runs, key=lambda r: (r[0], r[2])))
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert tuple(got[doc_id])[1:] == (*want, sha(lines), sha(kept))
    cut = periodic.without_runs(docs)
    assert set(cut.columns) == set(docs.columns) and cut.count() == len(rows)
    assert periodic.run_digests(nothing).count() == 0
