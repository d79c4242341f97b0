"""Quality rules on repetition: how much of a text lies inside n-grams and lines that recur.

Every word is hashed once; hashes of several n-gram lengths are rolled from the word
hashes, and sorting them with the row mixed in finds those that recur within a text.
Coverage counts characters (code points), each once, however many recurring n-grams
hold it.

Defined cases: a null or empty text has no words, fails the length rule and isn't
kept; repeated rows and equal texts get equal results; rows are judged alone, so an
empty table gives an empty result and nothing is shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import textarrays as ta
from tributary.llm.columns import on_text, struct_of, table

# Largest accepted share of characters inside recurring n-grams, by n-gram length in words.
NGRAM_LIMITS = {5: 0.40, 7: 0.35, 10: 0.30}
LINE_LIMIT = 0.30
SYMBOL_LIMIT = 0.05
MIN_WORDS = 50
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))

RETURNS = (
    "struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long,"
    "line_share:double,worst_ngram_excess:double,base_failed:boolean,kept:boolean>"
)


def _in_row(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    return ta.mix(hashes + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _covered(words: ta.Words, n: int) -> np.ndarray:
    """Which words lie in an ``n``-word window found twice or more in their text."""
    out = np.zeros(len(words.hash), bool)
    at, hashes = ta.windows(words, n)
    at = at[ta.repeated(_in_row(hashes, words.doc[at]))]
    for k in range(n):
        out[at + k] = True
    return out


def _lines(words: ta.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of the lines holding a word, and whether an earlier line of the text equals them."""
    breaks = np.flatnonzero(words.data == 10)
    edges = np.unique(np.concatenate([words.offsets[:-1], breaks + 1]))
    edges = edges[edges < len(words.data)]
    end = np.append(edges[1:], len(words.data))
    end = end - (words.data[end - 1] == 10) if len(end) else end
    has_word = np.searchsorted(words.start, end) > np.searchsorted(words.start, edges)
    start, end = edges[has_word], end[has_word]
    row = np.searchsorted(words.offsets, start, "right") - 1
    # In pieces, as hashing needs some tens of bytes for each byte of text.
    parts, at = [], 0
    while at < len(start):
        to = max(at + 1, int(np.searchsorted(end, start[at] + ta.CHUNK_BYTES)))
        parts.append(ta.hash_spans(words.data, start[at:to], end[at:to]))
        at = to
    keys = _in_row(np.concatenate(parts) if parts else np.zeros(0, np.uint64), row)
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    return start, end, row, again


def measure(text: pa.Array) -> pa.Array:
    """Counts, coverage and verdict for each text of a batch."""
    words = ta.words(text)
    rows = words.rows
    points = np.zeros(len(words.data) + 1, np.int64)
    np.cumsum((words.data & 0xC0) != 0x80, out=points[1:])
    length = points[words.end] - points[words.start]

    def per_row(row: np.ndarray, weight: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(row, weight, rows).astype(np.int64)

    n_words = np.diff(words.first)
    chars = per_row(words.doc, length)
    symbols = np.zeros(len(words.data) + 1, np.int64)
    np.cumsum(_SYMBOL[words.data], out=symbols[1:])
    n_symbols = symbols[words.offsets[1:]] - symbols[words.offsets[:-1]]
    start, end, line_row, again = _lines(words)
    dup_lines = per_row(line_row[again])
    dup_line_chars = per_row(line_row[again], (points[end] - points[start])[again])
    text_chars = points[words.offsets[1:]] - points[words.offsets[:-1]]
    repeat_words = per_row(words.doc[_covered(words, 3)])
    excess = np.full(rows, -1.0)
    for n, limit in NGRAM_LIMITS.items():
        inside = _covered(words, n)
        share = per_row(words.doc[inside], length[inside]) / np.maximum(chars, 1)
        excess = np.maximum(excess, share - limit)
    line_share = dup_line_chars / np.maximum(text_chars, 1)
    failed = (n_words < MIN_WORDS) | (100 * repeat_words > 50 * n_words)
    kept = ~failed & (excess <= 0) & (line_share <= LINE_LIMIT) & (n_symbols <= SYMBOL_LIMIT * np.maximum(chars, 1))
    return struct_of(
        n_words=n_words.astype(np.int64), word_chars=chars, n_symbols=n_symbols, n_dup_lines=dup_lines,
        n_repeat_words=repeat_words, line_share=line_share, worst_ngram_excess=excess, base_failed=failed, kept=kept,
    )


def repetition(text: Column) -> Column:
    """Struct of counts, coverage and the ``kept`` verdict for a text column."""
    return on_text(measure, RETURNS, text)


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by its repetition; one row per document."""
    docs = table(spark, data_dir, "documents")
    return docs.select("doc_id", repetition(F.col("text")).alias("r")).select("doc_id", "r.*")
