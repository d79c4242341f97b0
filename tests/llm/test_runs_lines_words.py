"""Periodic runs, shared lines and spelling variants, against brute force."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tributary import session
from tributary.llm import line_index, periodic_runs, spelling_variants


def _runs(words, min_length=12):
    found = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            end = i
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            if end > i and end - i + p >= max(min_length, 2 * p):
                found.setdefault((i, end - i + p), p)
            i = max(end, i + 1)
    return sorted((start, length, p) for (start, length), p in found.items())


def _odd_word_texts():
    # Made-up texts over few words, so that runs overlap, nest and touch the ends.
    rng = random.Random(4)
    texts = []
    for _ in range(300):
        words = [rng.choice("abcé"[: rng.randrange(1, 5)]) for _ in range(rng.randrange(120))]
        if len(words) > 20:
            a, p = rng.randrange(10), rng.randrange(1, 30)
            words[a + p :] = [words[a + k % p] if a + k % p < len(words) else "x" for k in range(len(words) - a - p)]
        texts.append(rng.choice([" ", "\n", "\t \v"]).join(words))
    return [*texts, "", None, "  ", "one", "w " * 5000, " ".join(f"w{k % 1700}" for k in range(5000))]


def test_runs_equal_brute_force(spark):
    texts = _odd_word_texts()
    docs = spark.createDataFrame([(i, t, "old", 1) for i, t in enumerate(texts)], "doc_id long, text string, found string, longest int")
    found = {r.doc_id: r.r for r in docs.select("doc_id", periodic_runs.periodic_runs(docs["text"]).alias("r")).collect()}
    digests = {r.doc_id: r for r in periodic_runs.run_digests(docs).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"\S+", text or "")
        want = _runs(words) if len(words) < 1000 else [(0, 5000, 1 if words[0] == words[1] else 1700)]
        assert [tuple(r) for r in found[i].runs] == want
        gone = {k for start, length, p in want for k in range(start + p, start + length)}
        assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
        best = max(want, key=lambda r: (r[1], -r[0], -r[2]), default=(None, None, None))
        assert (digests[i].n_runs, digests[i].start, digests[i].length, digests[i].period) == (len(want), *best)
    assert periodic_runs.run_digests(docs.where("false")).count() == 0


def test_common_extension_equals_brute_force():
    rng = np.random.default_rng(5)
    codes = np.tile(rng.integers(0, 3, 45), 6).astype(np.uint64)
    codes[100] = 9
    i, j = rng.integers(0, len(codes), (2, 2000))
    i, j = i[i != j], j[i != j]
    want = [next((k for k in range(len(codes) - max(a, b)) if codes[a + k] != codes[b + k]), len(codes) - max(a, b)) for a, b in zip(i, j, strict=True)]
    assert periodic_runs.CommonExtension(codes)(i, j).tolist() == want


def _without_shared(rows, counted, min_documents=3):
    def key(line):
        line = re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
        return line if len(line) >= 20 else None

    holders = defaultdict(set)
    for doc_id, text in counted:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    drops = lambda line, own: key(line) and len(holders[key(line)]) >= min_documents and own is not None and max(holders[key(line)]) != own
    return sorted(((doc_id, "\n".join(x for x in (text or "").split("\n") if not drops(x, doc_id))) for doc_id, text in rows), key=repr)


@pytest.fixture
def small_filters(monkeypatch):
    monkeypatch.setattr(line_index, "LINES_PER_SHARD", 20)


@pytest.mark.parametrize("filter_bytes", [line_index.FILTER_BYTES, 0])
def test_lines_are_removed_and_come_back(spark, small_filters, monkeypatch, filter_bytes):
    monkeypatch.setattr(line_index, "FILTER_BYTES", filter_bytes)
    rng = random.Random(3)
    # Made-up lines in several spellings; one is in nearly every document.
    pool = [f"Invented line NUMBER {i} à la carte" for i in range(150)] + ["short", "", " "]
    spell = [str, str.strip, lambda line: f" \t{line}\r", lambda line: line.replace("NUMBER", "number")]
    text = lambda: "\n".join(["A line that all of these share", *(rng.choice(spell)(x) for x in rng.choices(pool, k=rng.randrange(9)))])
    rows = [(i, text()) for i in range(240)] + [(500, None), (501, ""), (502, "É" * 25)]
    table = lambda some: spark.createDataFrame([(*r, "old") for r in some], "doc_id long, text string, n_lines string")
    index = line_index.LineIndex(spark, session.run_dir(spark, "lines"))
    docs = lambda some: sorted(((r.doc_id, r.text) for r in index.drop_repeats(table(some)).collect()), key=repr)
    assert docs(rows[:5]) == sorted(rows[:5], key=repr)
    index.add(table(rows[:100]))
    index.add(table(rows[100:]))
    assert docs(rows) == _without_shared(rows, rows)
    index.remove(table(rows[60:200]))
    left = rows[:60] + rows[200:]
    assert docs(left) == _without_shared(left, left)
    index.add(table([]))
    index.add(table([(None, rows[0][1]), (0, rows[0][1])]))
    index.remove(table([rows[0]]))
    assert docs([*left, (None, rows[1][1])]) == _without_shared([*left, (None, rows[1][1])], left)
    assert index.drop_repeats(table(rows)).columns == ["doc_id", "text", "n_lines", "_n_lines", "n_dropped"]


def test_filter_holds_what_was_inserted_and_not_deleted():
    rng = random.Random(6)
    digests = [rng.randbytes(line_index.DIGEST_BYTES) for _ in range(3000)]
    held = line_index.CuckooFilter.of(digests[:1000])
    assert held.change(digests[1000:1500], digests[:500])
    assert held.may_hold(digests[500:1500]).all()
    assert held.may_hold(digests[:500]).sum() + held.may_hold(digests[1500:]).sum() < 20
    assert (held.table > 0).sum() == 1000


def _variants(texts, min_chars, min_count):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if len(w) >= min_chars)
    counts = {w: n for w, n in counts.items() if n >= min_count}

    def near(a, b):
        if abs(len(a) - len(b)) > 1 or a == b:
            return False
        a, b = sorted([a, b], key=len)
        k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return a[k + (len(a) == len(b)) :] == b[k + 1 :]

    rows = {}
    for w, n in counts.items():
        others = [x for x in counts if near(w, x)]
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form = best if best and counts[best] >= 2 * n else None
        rows[w] = [form, w, n, len(others), counts.get(form)]
    for row in rows.values():
        while rows[row[1]][0]:
            row[1] = rows[row[1]][0]
    return rows


@pytest.mark.parametrize("min_chars", [5, 3])
def test_variants_equal_brute_force(spark, monkeypatch, min_chars):
    monkeypatch.setattr(spelling_variants, "ROWS_AT_ONCE", 50)
    monkeypatch.setattr(spelling_variants, "QUERIES_AT_ONCE", 7)
    rng = random.Random(8)
    # Made-up words over few letters, so that many are one edit apart.
    vocabulary = ["".join(rng.choices("aBéÿ", k=rng.randrange(2, 9))) for _ in range(400)] + ["a" * 40, "a" * 41, "É" * 6, "é" * 6]
    texts = [" ".join(rng.choices(vocabulary, [1 / (k + 1) for k in range(len(vocabulary))], k=60)) for _ in range(150)]
    texts += [None, "", "1 2 !", "a" * 40 + "-" + "a" * 41] + ["a" * 40] * 3 + ["a" * 41] * 9
    docs = spark.createDataFrame([(t, "old") for t in texts], "text string, word string")
    found = {r.word: list(r)[1:] for r in spelling_variants.spelling_variants(docs, min_chars).collect()}
    assert found == _variants(texts, min_chars, 3)
    assert spelling_variants.spelling_variants(docs.where("false")).count() == 0


def test_words_of_a_batch_are_counted_without_a_python_string_for_each():
    # Made-up texts; only A-Z change case, and the signs for times and divided by count as letters.
    texts = pa.array([None, "", "Ébène ébène EBÈNE, eb×÷ne\0short 1ſtreet", "-" + "Plain Words " * 20_000 + "Ωmega", "tiny"])
    tracemalloc.start()
    found = spelling_variants.words_of_batch(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    expected = {"Ébène": 1, "ébène": 1, "ebÈne": 1, "eb×÷ne": 1, "short": 1, "treet": 1, "plain": 20_000, "words": 20_000}
    assert [{w["word"]: w["n"] for w in row} for row in found.to_pylist()] == [expected, {}, {}, {}, {}]
    assert peak < 100_000
    assert spelling_variants.words_of_batch(texts[:0]).to_pylist() == []
    assert spelling_variants.words_of_batch(texts[:2], 0).to_pylist() == [[], []]
