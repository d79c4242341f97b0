"""Operators that compare documents or count over the corpus, against brute force."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tributary.llm import columns, language_model, passages, shingle_links, vector_links


@pytest.fixture(scope="module", autouse=True)
def _ready(spark):
    columns.ready(spark)


def _components(keys, linked):
    root = list(range(len(keys)))
    changed = True
    while changed:
        changed = False
        for i, j in linked:
            low = min(root[i], root[j])
            changed |= root[i] != low or root[j] != low
            root[i] = root[j] = low
    groups = {}
    for i, r in enumerate(root):
        groups.setdefault(r, []).append(keys[i])
    return [min(groups[r]) for r in root]


def _near_copies(n_families=6, copies=12, words=80, edits=4):
    # Made-up texts: copies of a few originals with some words changed.
    rng = random.Random(7)
    rows = []
    for _ in range(n_families):
        original = [f"w{rng.randrange(5000)}" for _ in range(words)]
        for _ in range(copies):
            copy = list(original)
            for _ in range(rng.randrange(edits)):
                copy[rng.randrange(words)] = f"x{rng.randrange(5000)}"
            rows.append(" ".join(copy))
    return rows


@pytest.mark.parametrize("block_rows", [1000, 5])
def test_jaccard_components_equal_brute_force(spark, block_rows):
    texts = _near_copies() + ["", None, "  ", "one", "ONE", "one two", "two one", "a b c", "A b C", "a b c d"]
    docs = spark.createDataFrame([(i * 3, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, node string")
    sets = []
    for text in texts:
        words = re.findall(r"\S+", (text or "").lower())
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    linked = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j])]
    want = _components([i * 3 for i in range(len(texts))], linked)
    rows, links = shingle_links.shingle_links(docs, block_rows=block_rows)
    found = rows.join(links, "node", "left").toPandas().sort_values("doc_id")
    assert found["size"].tolist() == [len(s) for s in sets]
    group = found["component"].fillna(found["node"])
    got = found.groupby(group)["doc_id"].transform("min").fillna(found["doc_id"]).astype(int)
    assert got.tolist() == want


def test_one_document_of_each_group_stays(spark):
    rows = [(2, "a b c d"), (1, "a b c d"), (1, "a b c d"), (None, "A b c d"), (4, "x y z"), (5, None), (5, None), (6, "")]
    docs = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, rank string")
    kept = shingle_links.drop_similar(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == [(1, "a b c d"), (4, "x y z"), (5, ""), (5, ""), (6, "")]
    assert shingle_links.drop_similar(docs.where("false")).count() == 0


@pytest.mark.parametrize("block_rows", [2048, 7])
def test_vector_links_equal_brute_force(spark, block_rows):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(8, 16))
    vectors = [(centres[i % 8] + 0.06 * rng.normal(size=16)).astype(float).tolist() for i in range(160)]
    vectors += [vectors[0], [2 * x for x in vectors[0]]]
    labels = [i % 2 for i in range(len(vectors))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    rows = [(i, v, k) for i, (v, k) in enumerate(zip(vectors + odd, labels + [0] * len(odd), strict=True))] + [(999, vectors[0], None)]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    close = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == labels)
    want = _components(list(range(len(vectors))), np.argwhere(close).tolist())
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = vector_links.vector_links(docs, pivots=5, cell_rows=1, block_rows=block_rows).toPandas().set_index("vec_id").sort_index()
    assert found["n_links"].tolist() == (close.sum(1) - 1).tolist() + [0] * (len(odd) + 1)
    assert found["component_id"].tolist() == want + [*range(len(vectors), len(rows) - 1), 999]
    assert vector_links.vector_links(docs.where("false")).count() == 0


def test_later_copies_of_passages_go(spark):
    # Made-up sentences; the passage starts in the middle of one in the second text.
    passage = " ".join(f"Sentence number {i} of this shared passage stands here." for i in range(8))
    rows = [
        (1, f"An opening line.\n{passage}\nIts own end."), (2, f"Something else, {passage} and more"), (3, passage), (4, "Short line.\nShort line."),
        (5, None), (6, ""), (7, "é " + passage),
    ]
    docs = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, removed string")
    found = {r.doc_id: r for r in passages.remove_repeats(docs).collect()}
    original = dict(rows)
    assert found[1].text == original[1] and found[4].text == original[4] and found[5].text is None and found[6].text == ""
    assert found[2].text == "Something else,  and more" and found[3].text == "" and found[7].text == "é "
    span = found[7]["_removed"][0]
    assert original[7][span.start : span.end] == passage
    assert passages.remove_repeats(docs.where("false")).count() == 0


def test_language_model_scores(spark):
    rng = random.Random(2)
    tongues = [[f"{c}{i}" for i in range(60)] for c in "abc"]
    texts = [" ".join(rng.choices(tongues[k % 3], k=rng.randrange(1, 700))) for k in range(150)] + ["", None, "Never SEEN words"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    fitted = language_model.fit_language_model(docs.where("doc_id < 140"))
    words = [[*(t or "").lower().split(), None] for t in texts]
    counts = Counter(w for row in words[:140] for w in row)
    total, distinct = sum(counts.values()), len(counts)
    found = language_model.score_texts(docs, *fitted).toPandas().set_index("doc_id").sort_index()
    assert found["n_tokens"].tolist() == [len(w) for w in words]
    assert found["n_known"].tolist() == [sum(w in counts for w in row) for row in words]
    want = [sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in row) for row in words]
    assert np.allclose(found["base_score"], want)
    # States that follow the language predict its words better than frequencies do.
    assert found["score"][140:150].sum() > found["base_score"][140:150].sum()


def test_forward_recursion_is_exact():
    rng = np.random.default_rng(0)
    share = lambda *shape: (x := rng.random(shape)) / x.sum(-1, keepdims=True)
    start, move, emit = share(8), share(8, 8), share(8, 5).T
    model = language_model.HiddenMarkov(start, start, move, emit)
    texts = [rng.integers(0, 5, n) for n in (1, 40, 16, 17, 333)]
    got = model.likelihood(np.concatenate(texts), np.cumsum([0, *map(len, texts)]))
    for text, value in zip(texts, got, strict=True):
        alpha, log = start * emit[text[0]], 0.0
        for token in text[1:]:
            log, alpha = log + math.log10(alpha.sum()), alpha / alpha.sum() @ move * emit[token]
        assert math.isclose(log + math.log10(alpha.sum()), value, rel_tol=1e-9)


def _without_repeats(rows, min_words):
    """Plain version for texts of lower-case lines: a unit is a line."""
    seen, out = set(), {}
    for key, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        if text is None:
            out[key] = None
            continue
        runs, at, last = [], 0, False
        for line in text.split("\n"):
            words = line.lower().split()
            repeated = bool(words) and tuple(words) in seen
            if repeated and last:
                runs[-1] = [runs[-1][0], at + len(line), runs[-1][2] + len(words)]
            elif repeated:
                runs.append([at, at + len(line), len(words)])
            if words:
                seen.add(tuple(words))
                last = repeated
            at += len(line) + 1
        for start, end, words in reversed(runs):
            text = text[:start] + text[end:] if words >= min_words else text
        out[key] = text
    return out


@pytest.mark.parametrize(("min_words", "common"), [(1, 1), (5, 4), (5, 10_000)])
def test_removed_passages_equal_plain_python(spark, monkeypatch, min_words, common):
    # Some lines are far more frequent than others, so both ways of joining them take part.
    monkeypatch.setattr(passages, "COMMON_DIGESTS", common)
    rng = random.Random(7)
    lines = ["", *(" ".join(f"w{rng.randrange(40)}" for _ in range(rng.randrange(1, 5))) for _ in range(60))]
    rows = [(i, "\n".join(rng.choice(lines[: rng.choice((3, 61))]) for _ in range(rng.randrange(9)))) for i in range(120)] + [(None, lines[5]), (500, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.text for r in passages.remove_repeats(docs, min_words=min_words).collect()}
    assert found == _without_repeats(rows, min_words)
