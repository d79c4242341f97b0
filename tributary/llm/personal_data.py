"""Personal data: fixed patterns, extended by a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers. The
field then judges what else may name the same thing: other long numbers, four short
numbers in a row, and user names with a dot or an underscore. Every mention shares a
potential with the mention next to it, and a skip potential with a distant one of the
same digits or name, so "020 5550 0100" is a phone number where the document also holds
"+44 20 5550 0100". Labels come from loopy belief propagation over all mentions of a
batch at once. Found mentions are added to the patterns' spans; none is removed.

What the patterns accept is observed, and so is what matches a pattern but fails its
check: that is never personal data. Potentials are learned from counts over all texts.
A recognised number also serves as an example of one without its telling sign: it
counts as personal if an earlier copy is recognised, else not.

Defined cases: a null or empty text has no spans; offsets are code points with the end
exclusive; repeated rows get equal spans; copies are linked with the first recognised
one, so a number that occurs very often has one link a copy.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.columns import on_text, ready, release_memory, struct_of, table

KINDS = ("email", "ip", "card", "phone")
LABELS = len(KINDS) + 1  # Label 0 is none.
CERTAIN = 0.8
SWEEPS = 12
SAME_DIGITS = 8  # National and international forms of a number end alike.
NEAR = 3  # characters between neighbours
Span = tuple[int, int, int]  # kind, start, end

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGN = re.compile(r"[0-9@]")
_NUMBER = re.compile(r"(?<![A-Za-z0-9])\(?[0-9]+(?:[] ()./_[-]{1,3}[0-9]+)*(?![A-Za-z0-9])")
_NAME = re.compile(r"(?<![A-Za-z0-9._@-])[A-Za-z][A-Za-z0-9]*(?:[._][A-Za-z0-9]+)+(?![A-Za-z0-9_@-])")
_GROUP = re.compile("[0-9]+")


def _luhn(digits: str) -> bool:
    twice = [sum(divmod(2 * int(c), 10)) for c in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(twice)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Spans that the patterns accept, and those that match a pattern but fail its check."""
    good: list[Span] = []
    failed: list[Span] = []
    at, free = text.find("@"), 0
    while at >= 0:
        # From each @ to both sides, so long runs without one cost nothing.
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            good.append((0, start, free))
        at = text.find("@", max(at + 1, free))
    for m in _IP.finditer(text):
        parts = m[0].split(".")
        if all(len(part.lstrip("0")) < 4 and int(part[-3:]) <= 255 for part in parts):
            good.append((1, *m.span()))
        elif max(map(len, parts)) <= 3:  # Longer parts never looked like an address.
            failed.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 16 <= len(digits) <= 19:
            (good if _luhn(digits) else failed).append((2, *m.span()))
    for m in _PHONE.finditer(text):
        (good if 8 <= len(_digits(m[0])) <= 15 else failed).append((3, *m.span()))
    return good, failed


@dataclass
class Mentions:
    """What may be personal data in the texts of a batch, and the pairs that share potentials.

    ``seen`` is the label that the patterns give, -1 where none matched. ``look`` says how
    a mention is written, apart from the signs that the patterns go by.
    """

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    seen: np.ndarray
    look: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


LOOKS = 13  # A name, or one of six sizes with or without separators.


def _look(mention: str) -> int:
    if not "0" <= mention[-1] <= "9" or mention[0].isalpha() or "@" in mention:
        return 0
    groups = _GROUP.findall(mention)
    digits = sum(map(len, groups))
    size = 0 if len(groups) == 4 and max(map(len, groups)) <= 3 else 1 + bisect_left((9, 11, 15, 19), digits)
    return 1 + 2 * size + (len(groups) > 1)


def _identities(mention: str, seen: int) -> list[str]:
    """What copies of a mention share with it: a name, four numbers, or the last digits."""
    if seen == 1 or mention[0].isalpha():
        name = mention.partition("@")[0].lower()
        return [name] if _NAME.fullmatch(name) else []
    groups = _GROUP.findall(mention)
    digits = "".join(groups[-SAME_DIGITS:])
    out = []
    if len(groups) == 4 and max(map(len, groups)) <= 3 and seen in (-1, 0, 2):
        out.append(".".join(groups))
    if len(digits) >= SAME_DIGITS and seen != 2:
        out.append(digits[-SAME_DIGITS:])
    return out


def _open_mentions(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Numbers, and names if the text holds an e-mail address, between what the patterns matched."""
    shapes = [_NUMBER, _NAME] if any(seen == 1 for *_, seen in known) else [_NUMBER]
    at = 0
    for start, end, _ in [*known, (len(text), len(text), 0)]:
        if start > at:
            for shape in shapes:
                yield from ((*m.span(), -1) for m in shape.finditer(text, at, start))
        at = max(at, end)


def mentions_of(texts: list[str | None]) -> tuple[Mentions, list[list[Span]]]:
    """All mentions with their links, and the spans that the patterns accept in each text."""
    nodes: list[tuple[int, int, int, int, int]] = []
    chain, skip, base = [], [], []
    for row, text in enumerate(texts):
        if not text or not _SIGN.search(text):
            base.append([])
            continue
        good, failed = pattern_spans(text)
        base.append(good)
        known = sorted([(start, end, kind + 1) for kind, start, end in good] + [(start, end, 0) for _, start, end in failed])
        found = [(m, _identities(text[m[0] : m[1]], m[2])) for m in sorted([*known, *_open_mentions(text, known)])]
        found = [(m, keys) for m, keys in found if keys or m[2] >= 0]
        first: dict[str, int] = {}
        # The first recognised mention stands for all copies; failing that, the first one.
        for wanted in (lambda seen: seen > 0, lambda seen: seen == 0, lambda seen: seen < 0):
            for node, ((_, _, seen), keys) in enumerate(found, len(nodes)):
                if wanted(seen):
                    skip += [(first[key], node) for key in keys if first.setdefault(key, node) != node]
        for node, ((start, end, seen), _) in enumerate(found, len(nodes)):
            if nodes and nodes[-1][0] == row and 0 <= start - nodes[-1][2] <= NEAR:
                chain.append((node - 1, node))
            nodes.append((row, start, end, seen, _look(text[start:end])))
    columns = np.array(nodes, np.int64).reshape(-1, 5).T
    return Mentions(*columns, *(np.array(x, np.int64).reshape(-1, 2) for x in (chain, skip))), base


@dataclass
class SkipChainField:
    """Potentials: how far each look speaks for "none", and what equal labels of neighbours and of copies are worth."""

    none: np.ndarray
    chain: float
    skip: float

    def marginals(self, found: Mentions) -> np.ndarray:
        """Label probabilities of each mention by loopy belief propagation."""
        own = np.zeros((len(found.row), LABELS))
        own[:, 0] = self.none[found.look]
        observed = np.flatnonzero(found.seen >= 0)
        own[observed, found.seen[observed]] += 1e6
        pairs = np.concatenate([found.chain, found.skip])
        source, target = np.concatenate([pairs, pairs[:, ::-1]]).T
        worth = np.tile(np.repeat([self.chain, self.skip], [len(found.chain), len(found.skip)]), 2)
        potential = worth[:, None, None] * np.eye(LABELS)
        back = np.roll(np.arange(len(source)), len(pairs))
        message = np.zeros((len(source), LABELS))
        for _ in range(SWEEPS if len(source) else 0):
            belief = own + self._gathered(message, target, len(own))
            sent = (belief[source] - message[back])[:, :, None] + potential
            top = sent.max(1, keepdims=True)
            new = np.log(np.exp(sent - top).sum(1)) + top[:, 0]
            new -= new.max(1, keepdims=True)
            # Damped, as messages on loops can swing.
            message = 0.5 * message + 0.5 * new
        belief = own + self._gathered(message, target, len(own))
        belief = np.exp(belief - belief.max(1, keepdims=True))
        return belief / belief.sum(1, keepdims=True)

    @staticmethod
    def _gathered(message: np.ndarray, target: np.ndarray, size: int) -> np.ndarray:
        return np.stack([np.bincount(target, message[:, k], size) for k in range(LABELS)], 1)


def examples_of(texts: list[str | None]) -> np.ndarray:
    """Training examples: look, labels of the copy and of both neighbours (-1: none or unknown), and own label.

    Mentions that no pattern matched are examples of "none", unless a copy is recognised:
    those are left open.
    """
    found, _ = mentions_of(texts)
    copy, left, right = np.full((3, len(found.row)), -1)
    np.maximum.at(copy, found.skip[:, 1], found.seen[found.skip[:, 0]])
    left[found.chain[:, 1]] = found.seen[found.chain[:, 0]]
    right[found.chain[:, 0]] = found.seen[found.chain[:, 1]]
    label = np.where(copy > 0, found.seen, 0)
    return np.stack([found.look, copy, left, right, label], 1)[label >= 0]


def fit_field(examples: np.ndarray, counts: np.ndarray, steps: int = 500, ridge: float = 1e-3) -> SkipChainField:
    """Fit all potentials by pseudo-likelihood to distinct examples and how often each occurs.

    One example of each kind and look is added, so that a table without copies gives a usable field.
    """
    kinds, looks = np.arange(1, LABELS), np.arange(LOOKS)
    made = [(look, copy, -1, -1, max(copy, 0)) for look in looks for copy in (-1, *kinds)]
    examples = np.concatenate([np.reshape(examples, (-1, 5)), made]).astype(int)
    counts = np.concatenate([counts, np.ones(len(made))])
    look, *partners, label = examples.T
    copy, left, right = (p[:, None] == np.arange(LABELS) for p in partners)
    design = np.zeros((len(label), LABELS, LOOKS + 2))
    design[np.arange(len(label)), 0, look] = 1
    design[:, :, LOOKS], design[:, :, LOOKS + 1] = left.astype(int) + right, copy
    # Personal data and the rest weigh the same, however rare the former is.
    weight = counts / np.bincount(label > 0, counts)[(label > 0).astype(int)]
    target = np.eye(LABELS)[label]
    weights, speed = np.zeros(LOOKS + 2), np.zeros(LOOKS + 2)
    for _ in range(steps):
        score = design @ weights
        p = np.exp(score - score.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        speed = 0.9 * speed - 0.3 * (np.einsum("n,nl,nlp->p", weight, p - target, design) + ridge * weights)
        weights += speed
    return SkipChainField(weights[:LOOKS], float(weights[LOOKS]), float(weights[LOOKS + 1]))


def _shared_part(text: str, start: int, end: int, other: str) -> int:
    """Where a number begins once groups of digits before those that it shares with ``other`` are left out."""
    groups, rest = list(_GROUP.finditer(text, start, end)), _digits(other)
    at = len(groups)
    while at and rest:
        at -= 1
        if not rest.endswith(groups[at][0]):
            # A national number may begin with a zero that the international form lacks.
            at += not groups[at][0].lstrip("0") or not rest.endswith(groups[at][0].lstrip("0"))
            break
        rest = rest[: -len(groups[at][0])]
    begin = groups[min(at, len(groups) - 1)].start()
    return begin - (begin > start and text[begin - 1] == "(")


def find_spans(texts: list[str | None], field: SkipChainField) -> tuple[list[list[Span]], list[list[Span]]]:
    """For each text the patterns' spans, and all spans with those that the field adds; both by kind and start."""
    found, base = mentions_of(texts)
    every = [list(spans) for spans in base]
    if (found.seen < 0).any():
        odds = field.marginals(found)
        added = np.flatnonzero((found.seen < 0) & (odds[:, 1:].max(1) >= CERTAIN))
        partner = dict(found.skip[found.seen[found.skip[:, 0]] > 0, ::-1].tolist())
        for node in added.tolist():
            text, start, end = texts[found.row[node]], int(found.start[node]), int(found.end[node])
            kind = int(odds[node].argmax()) - 1
            if found.look[node] and node in partner:
                other = partner[node]
                start = _shared_part(text, start, end, text[found.start[other] : found.end[other]])
            every[found.row[node]].append((kind, start, end))
    return [sorted(x) for x in base], [sorted(x) for x in every]


def spans_text(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def personal_data(text: Column, field: SkipChainField) -> Column:
    """Counts and digest of the patterns' spans, and all spans, for each text."""

    def scan(column: pa.Array) -> pa.Array:
        base, every = find_spans(column.to_pylist(), field)
        counts = {f"n_{name}": pa.array([sum(s[0] == k for s in x) for x in base], pa.int64()) for k, name in enumerate(KINDS)}
        digests = [hashlib.sha256(spans_text(x).encode()).hexdigest() for x in base]
        return struct_of(**counts, base_sha256=pa.array(digests), spans=pa.array(map(spans_text, every)))

    fields = ",".join(f"n_{name}:long" for name in KINDS)
    return on_text(scan, f"struct<{fields},base_sha256:string,spans:string>", text)


def redact(text: Column, field: SkipChainField) -> Column:
    """The text with each span replaced by its kind in angle brackets; null stays null."""

    def replace(column: pa.Array) -> pa.Array:
        texts = column.to_pylist()
        for k, spans in enumerate(find_spans(texts, field)[1]):
            parts, at = [], 0
            for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
                if end > at:
                    parts += [texts[k][at:start] if start > at else "", f"<{KINDS[kind]}>"]
                    at = end
            if spans:
                texts[k] = "".join(parts) + texts[k][at:]
        return pa.array(texts, pa.string())

    return on_text(replace, "string", text)


def _count_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct examples of each batch and how often they occur."""
    for batch in batches:
        counts = Counter(map(tuple, examples_of(batch["text"].to_pylist()).tolist()))
        arrays = [pa.array([list(x) for x in counts], pa.list_(pa.int64())), pa.array(counts.values(), pa.int64())]
        yield pa.RecordBatch.from_arrays(arrays, ["example", "n"])
        release_memory()


def learn_field(docs: DataFrame) -> SkipChainField:
    """Fit the field to all texts. Only counts of distinct examples reach the driver, of which there are few by design."""
    ready(docs.sparkSession)
    usable = docs.select("text").where(F.col("text").rlike("[0-9@]"))
    counts = usable.mapInArrow(_count_examples, "example array<long>, n long").groupBy("example").agg(F.sum("n").alias("n")).collect()
    return fit_field(np.array([row.example for row in counts]), np.array([row.n for row in counts]))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = table(spark, data_dir, "documents")
    return docs.select("doc_id", personal_data(F.col("text"), learn_field(docs)).alias("r")).select("doc_id", "r.*")
