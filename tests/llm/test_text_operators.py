"""Operators that judge each text alone, against plain Python versions."""

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql import functions as F

from tributary.llm import byte_bpe, columns, packing, personal_data, quality, repetition, textarrays, toxicity

# Made up for these tests: odd texts of every kind the operators have to bear.
ODD = [None, "", " \n\t ", "one", "a b", "A b a B a b", "é É ñ\n\nZß 日本語 😀", "x" * 9000, "ab " * 3000, "I'll don't stop  now "]
DOCS = "doc_id long, text string, score string, r string"


@pytest.fixture(scope="module")
def odd(spark):
    columns.ready(spark)
    rows = [(i, t, "old", "old") for i, t in enumerate(ODD)] + [(None, "one", None, None), (3, "one", "old", "old")]
    return spark.createDataFrame(rows, DOCS)


def test_word_hashes_tell_words_apart():
    texts = ODD + ["w" * textarrays.CHUNK_BYTES + " tail", "word " * 60_000]
    found = textarrays.words(pa.array(texts))
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    assert np.diff(found.first).tolist() == [len(w) for w in words]
    flat = [w for row in words for w in row]
    assert len(set(zip(flat, found.hash.tolist(), strict=True))) == len(set(flat)) == len(set(found.hash.tolist()))


def _plain_repetition(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


def test_repetition_counts(spark, odd):
    more = ["a b c\na b c\n x\na b c", "## <a> | b\n\n\n", " a\na\n a"]
    docs = odd.select("text").union(spark.createDataFrame([(t,) for t in more], "text string"))
    for row in docs.select("text", repetition.repetition(F.col("text")).alias("r")).select("text", "r.*").collect():
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == _plain_repetition(row.text)
        assert row.base_failed == (row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words)
        assert not (row.base_failed and row.kept)


def test_repetition_keeps_varied_text(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = spark.createDataFrame([(text,), (text[:500] * 5,)], "text string")
    assert [r[0].kept for r in rows.select(repetition.repetition(F.col("text"))).collect()] == [True, False]


def test_byte_bpe_matches_library_and_round_trips(odd):
    tiktoken = pytest.importorskip("tiktoken")
    file = byte_bpe.read_ranks()
    ranks = {k: v for k, v in ((byte_bpe.base64.b64decode(a), int(b)) for a, b in map(bytes.split, file.splitlines()))}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = byte_bpe.encode_text(F.col("text"), file)
    for row in odd.select("text", ids.alias("ids"), byte_bpe.decode_ids(ids, file).alias("back")).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(row.text or "")
        assert bytes(row.back).decode() == (row.text or "")


def _plain_spans(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    out = []
    for kind, pattern in patterns.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            twice = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits)))
            good = {"email": True, "ip": all(int(x) < 256 for x in m[0].split(".")) if kind == "ip" else True,
                    "card": 16 <= len(digits) <= 19 and twice % 10 == 0, "phone": 8 <= len(digits) <= 15}[kind]
            if good:
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(out)


def test_personal_data_patterns_and_added_spans(spark, odd):
    # Invented addresses and numbers.
    texts = [
        "é ann.lee@mail.example.com, 4111 1111 1111 1111", "a@b@c.example.org x@y 1.2.3.4.5 300.1.1.1 +1 (555) 555-0100.",
        "@@ 1.2 +12 9@ a.@b-.c-", "call +44 20 5550 0100 or 10.0.0.7", "a" * 50_000 + " 1" * 9,
    ]
    field = personal_data.learn_field(spark.createDataFrame([(t,) for t in texts * 20], "text string"))
    docs = odd.select("text").union(spark.createDataFrame([(t,) for t in texts], "text string"))
    for row in docs.select("text", personal_data.personal_data(F.col("text"), field).alias("r")).select("text", "r.*").collect():
        plain = _plain_spans(row.text or "")
        assert row.base_sha256 == hashlib.sha256(plain.encode()).hexdigest()
        assert set(filter(None, plain.split(","))) <= set(row.spans.split(","))
    masked = docs.where("text like 'call%'").select(personal_data.redact(F.col("text"), field)).first()[0]
    assert masked == "call <phone> or <ip>"


def _field(texts):
    return personal_data.fit_field(*np.unique(personal_data.examples_of(texts), axis=0, return_counts=True))


@pytest.mark.parametrize(("text", "found"), [
    # Invented numbers and names, each written again without its telling sign.
    ("Office: +44 20 5550 0100. " + "word " * 300 + "Ask at (020) 5550 0100 today", ["phone:(020) 5550 0100"]),
    ("In 2019 5555550100 and 555-555-0100, later +1 (555) 555-0100", ["phone:5555550100", "phone:555-555-0100"]),
    ("Host 10.20.30.40 is ip-10-20-30-40 or 10-20-30-40", ["ip:10-20-30-40"] * 2),
    ("Card 4111 1111 1111 1111, that is 4111.1111.1111.1111", ["card:4111.1111.1111.1111"]),
    ("Mail ann.lee@example.com; the user ann.lee, not ann.leeds or lee", ["email:ann.lee"]),
])
def test_distant_copies_decide(text, found):
    field = _field(["Call +44 20 5550 0100 now", "Order 5550100200, part 12-34-56-78, 4111111111111112"] * 30)
    base, every = personal_data.find_spans([text], field)
    added = [f"{personal_data.KINDS[k]}:{text[a:b]}" for k, a, b in every[0] if (k, a, b) not in base[0]]
    assert sorted(added) == sorted(found)
    alone = personal_data.SkipChainField(field.none, field.chain, 0.0)
    assert personal_data.find_spans([text], alone)[1] == base


def test_numbers_without_a_recognised_copy_are_none():
    # Invented numbers: failed checks stay out however often they occur, and so do plain long numbers.
    texts = ["pay 4111111111111112, then 4111111111111112 or 4111.1111.1111.1112", "300.1.1.1 and 300-1-1-1", "order 5550100200, order 5550100200", "v1.2.3.4567"]
    assert personal_data.find_spans(texts, _field(texts * 20))[1] == [[], [], [], []]
    assert personal_data.find_spans(texts, _field([]))[1] == [[], [], [], []]


def test_message_passing_is_exact_on_a_tree():
    field = personal_data.SkipChainField(np.linspace(-1, 2, personal_data.LOOKS), 0.7, 1.5)
    seen, look = np.array([-1, 4, -1, -1]), np.array([3, 5, 7, 9])
    chain, skip = np.array([[0, 1], [2, 3]]), np.array([[1, 2]])
    spare = np.zeros(4, int)
    got = field.marginals(personal_data.Mentions(spare, spare, spare, seen, look, chain, skip))
    want = np.zeros_like(got)
    for labels in itertools.product(range(personal_data.LABELS), repeat=4):
        if labels[1] == 4:
            score = sum(field.none[x] for x, k, s in zip(look, labels, seen, strict=True) if k == 0 and s < 0)
            score += sum(0.7 * (labels[a] == labels[b]) for a, b in chain) + sum(1.5 * (labels[a] == labels[b]) for a, b in skip)
            want[range(4), labels] += np.exp(score)
    assert np.allclose(got, want / want.sum(1, keepdims=True), atol=1e-3)


def _classified(spark, words, other):
    rng = np.random.default_rng(5)
    plain = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(600):
        own = list(rng.choice(plain, 60)) + list(rng.choice(words if i % 3 == 0 else other, 6))
        rows.append((i, " ".join(rng.permutation(own)), int(i % 3 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


def test_toxicity_generalises_from_stems(spark, odd):
    # Invented stems stand for toxic words.
    rows = _classified(spark, [f"grubbo{x}" for x in "abcdefghij"], ["fine", "well"])
    model = toxicity.fit_toxicity(rows.where("doc_id < 450").select("text", "label"))
    new = rows.where("doc_id >= 450").select("label", toxicity.toxicity(F.regexp_replace("text", "grubbo.", "grubbozz"), model).alias("p"))
    assert new.where((F.col("p") >= 0.5).cast("int") == F.col("label")).count() >= 145
    assert all(0 <= r.p <= 1 for r in odd.select(toxicity.toxicity(F.col("text"), model).alias("p")).collect())
    alone = toxicity.fit_toxicity(rows.where("label = 0").select("text", "label"))
    assert odd.select(toxicity.toxicity(F.col("text"), alone).alias("p")).distinct().count() == 1


def test_quality_separates_held_out_rows(spark, odd):
    rows = _classified(spark, ["clear", "sound", "neat"], ["!!", "CLICK", "$$"])
    model = quality.fit_quality(rows.where("doc_id < 450").select("text", "label"))
    new = rows.where("doc_id >= 450").select("label", quality.quality(F.col("text"), model).alias("p"))
    assert new.where((F.col("p") >= 0.7).cast("int") == F.col("label")).count() >= 145
    assert all(0 <= r.p <= 1 for r in odd.select(quality.quality(F.col("text"), model).alias("p")).collect())
    empty = quality.fit_quality(rows.where("false").select("text", "label"))
    assert odd.select(quality.quality(F.col("text"), empty).alias("p")).distinct().count() == 1


def test_packing_covers_every_token_once(spark, odd):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    found = packing.pack_documents(odd, capacity=50).toPandas()
    for i, text in enumerate(ODD):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = found[found.doc_id == i].sort_values("piece").drop_duplicates("piece")
        assert own.start.tolist() == list(range(0, len(ids), 50))
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[a : a + 50].tobytes()) for a in range(0, len(ids), 50)]
    placed = found.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert (placed["length"].cumsum() - found["length"] == found["offset"]).all()
    assert placed["length"].sum().max() <= 50
    assert packing.pack_documents(odd.where("false")).count() == 0


def test_plan_fills_gaps_exactly():
    rng = np.random.default_rng(1)
    counts = dict(Counter(rng.integers(1, 1500, 5000).tolist()))
    plan = packing.plan_fills(counts)
    used = Counter()
    for pattern, times in plan:
        assert sum(pattern) <= packing.CAPACITY
        used.update({k: n * times for k, n in Counter(pattern).items()})
    assert used == counts
    assert sum(times for _, times in plan) == -(-sum(k * n for k, n in counts.items()) // packing.CAPACITY)


def test_word_ids_equal_the_library():
    # Made-up words of letters, signs and characters whose lower case or composed form is special.
    rng = random.Random(5)
    letters = "aBcéÉÿŸİıßΣσςǅжЖ中あ0²'’.,;:!?#$%&*+-/<=>@|~\"()[]{}_\\\0̸́̇ 　​😀ﬁ×÷"
    words = ["".join(rng.choices(letters, k=rng.randrange(1, 8))) for _ in range(8000)]
    words += ["İ:", "İ.", "<|endoftext|>", "<|ENDOFTEXT|>", "x<|endoftext|>.", "É.", "É", "é", "don't."] * 20
    texts = [" ".join(rng.choices(words, k=9)) for _ in range(2000)] + ["", None, " ", "\0", "a \0 b", *words[-9:]]
    tokenizer = packing.WordTokenizer(packing.read_tokenizer())
    library = tokenizers.Tokenizer.from_str(packing.read_tokenizer())
    for part in (texts[:1000], texts[1000:]):
        ids, first = tokenizer.encode(pa.array(part, pa.string()))
        for k, text in enumerate(part):
            assert ids[first[k] : first[k + 1]].tolist() == library.encode(text or "", add_special_tokens=False).ids
