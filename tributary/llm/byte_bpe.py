"""Byte-level BPE encoding and decoding on padded numpy matrices.

A text is split by the vocabulary's pattern; each distinct piece is encoded once and
remembered. New pieces are laid out as the rows of matrices, one matrix per length
class. In each round every row looks up the ranks of its adjacent pairs in a hash
table, merges its leftmost pair of least rank, and is compacted; rows without a pair
to merge are finished. Ids are ranks, so a pair's rank is the id it merges into.

Defined cases: a null or empty text has no tokens; special-token strings are ordinary
text; a piece may be as long as the text itself.
"""

from __future__ import annotations

import base64
import hashlib
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.columns import on_text, struct_of, table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
REMEMBERED_PIECES = 500_000
MATRIX_CELLS = 1 << 19
NONE = np.int64(1) << 40


class PairTable:
    """Open-addressing hash table from (left id, right id) to the merged id."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [
            (left << 32 | right, rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None
        ]
        keys, values = np.array(pairs, np.int64).reshape(-1, 2).T
        bits = max(4, (4 * len(keys)).bit_length())
        self._shift = np.uint64(64 - bits)
        self._mask = (1 << bits) - 1
        self._keys = np.full(1 << bits, -1, np.int64)
        self._values = np.full(1 << bits, NONE, np.int64)
        slot = self._slot(keys)
        while len(keys):
            free = self._keys[slot] < 0
            _, lead = np.unique(np.where(free, slot, -1 - np.arange(len(slot))), return_index=True)
            lead = lead[free[lead]]
            self._keys[slot[lead]], self._values[slot[lead]] = keys[lead], values[lead]
            rest = np.ones(len(keys), bool)
            rest[lead] = False
            keys, values, slot = keys[rest], values[rest], (slot[rest] + 1) & self._mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self._shift).astype(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id each pair merges into, or NONE."""
        keys = left << 32 | right
        slot = self._slot(keys)
        found = self._keys[slot]
        out = np.where(found == keys, self._values[slot], NONE)
        open_ = np.flatnonzero((found != keys) & (found >= 0))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & self._mask
            found = self._keys[slot[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self._values[slot[open_[hit]]]
            open_ = open_[~hit & (found >= 0)]
        return out


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in rank_file.splitlines() if line)}
        self._pairs = PairTable(ranks)
        self._byte_id = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self._token = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._token[rank] = token
        self._split = regex.compile(PATTERN).findall
        self._known: dict[str, bytes] = {}
        self._after_blank: dict[str, bytes] = {}

    def _merge_rows(self, ids: np.ndarray, length: np.ndarray) -> list[bytes]:
        """Encode the rows of a padded matrix; padding is -1."""
        out: list[bytes] = [b""] * len(ids)
        row = np.arange(len(ids))
        pair = np.full(ids.shape, NONE)
        inside = np.arange(ids.shape[1]) + 1 < length[:, None]
        pair[inside] = self._pairs.merged(ids[inside], np.roll(ids, -1, 1)[inside])
        while len(row):
            at = pair.argmin(1)
            every = np.arange(len(row))
            best = pair[every, at]
            done = best == NONE
            for r in np.flatnonzero(done):
                out[row[r]] = ids[r, : length[r]].astype("<u4").tobytes()
            if done.any():
                go = ~done
                width = int(length[go].max()) if go.any() else 0
                row, ids, pair, length, at, best = row[go], ids[go, :width], pair[go, :width], length[go], at[go], best[go]
                every = np.arange(len(row))
                if not len(row):
                    break
            # Write the merged id, close the gap behind it, and look up its two new pairs.
            ids[every, at] = best
            behind = np.arange(ids.shape[1] - 1) > at[:, None]
            ids[:, :-1][behind] = ids[:, 1:][behind]
            pair[:, :-1][behind] = pair[:, 1:][behind]
            length = length - 1
            pair[every, length - 1] = NONE
            right = at + 1 < length
            r = every[right]
            pair[r, at[r]] = self._pairs.merged(best[r], ids[r, at[r] + 1])
            r = every[at > 0]
            pair[r, at[r] - 1] = self._pairs.merged(ids[r, at[r] - 1], best[r])
        return out

    def _merge_long(self, ids: np.ndarray) -> bytes:
        """Encode one long piece, merging all pairs of least rank in a round.

        That equals merging them one by one from the left unless a merge forms a pair
        of lower rank; then the round is taken back to its leftmost merge.
        """
        while len(ids) > 1:
            pair = self._pairs.merged(ids[:-1], ids[1:])
            best = pair.min()
            if best == NONE:
                break
            at = np.flatnonzero(pair == best)
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
            merged = self._at_once(ids, at, best)
            if len(at) > 1 and len(merged) > 1 and self._pairs.merged(merged[:-1], merged[1:]).min() < best:
                merged = self._at_once(ids, at[:1], best)
            ids = merged
        return ids.astype("<u4").tobytes()

    @staticmethod
    def _at_once(ids: np.ndarray, at: np.ndarray, merged: np.int64) -> np.ndarray:
        out = ids.copy()
        out[at] = merged
        return np.delete(out, at + 1)

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces, in matrices of similar row length."""
        raw = [piece.encode() for piece in pieces]
        length = np.fromiter(map(len, raw), np.int64, len(raw))
        order = np.argsort(length, kind="stable")
        at = 0
        while at < len(order):
            longest = int(length[order[at]] * 5 // 4 + 1)
            to = min(int(np.searchsorted(length[order], longest, "right")), at + max(1, MATRIX_CELLS // longest))
            rows = order[at:to]
            at = to
            if longest > 256:
                for r in rows:
                    self._known[pieces[r]] = self._merge_long(self._byte_id[np.frombuffer(raw[r], np.uint8)])
                continue
            width = int(length[rows[-1]])
            ids = np.full((len(rows), width), -1, np.int64)
            ids[np.arange(width) < length[rows, None]] = self._byte_id[np.frombuffer(b"".join(raw[r] for r in rows), np.uint8)]
            for r, encoded in zip(rows, self._merge_rows(ids, length[rows]), strict=True):
                self._known[pieces[r]] = encoded

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; new words of all texts are learnt together, a few megabytes at a time."""
        out: list[bytes] = []
        at = 0
        while at < len(texts):
            blocks, size = [], 0
            while at < len(texts) and size < 1 << 21:
                text = texts[at] or ""
                blocks.append(text.split(" "))
                size += len(text)
                at += 1
            out += self._encode_blocks(blocks)
        return out

    def _encode_blocks(self, blocks: list[list[str]]) -> list[bytes]:
        """Ids of texts that come split at blanks.

        No piece crosses a blank between two other characters, so what follows such a
        blank has the same ids wherever it occurs. Texts with a blank beside more white
        space, or at an end, are split by the pattern as a whole.
        """
        if len(self._known) + len(self._after_blank) > REMEMBERED_PIECES:
            self._known.clear()
            self._after_blank.clear()
        new = set().union(*blocks)
        ragged = {x for x in new if not x or x[0].isspace() or x[-1].isspace()}
        whole = [not ragged.isdisjoint(parts) for parts in blocks]
        fresh = list(new.difference(self._after_blank, ragged))
        pieces = [self._split(" " + x) for x in fresh]
        starts = [self._split(" ".join(parts) if w else parts[0]) for parts, w in zip(blocks, whole, strict=True)]
        self._learn(list(set().union(*pieces, *starts).difference(self._known)))
        ids = self._known.__getitem__
        self._after_blank.update((x, b"".join(map(ids, found))) for x, found in zip(fresh, pieces, strict=True))
        after = self._after_blank.__getitem__
        return [
            b"".join(map(ids, start)) + (b"" if w else b"".join(map(after, parts[1:])))
            for parts, start, w in zip(blocks, starts, whole, strict=True)
        ]

    def decode(self, ids: bytes) -> bytes:
        """Bytes of a text from its ids."""
        return b"".join(map(self._token.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _loaded(rank_file: bytes) -> ByteBpe:
    return ByteBpe(rank_file)


def encode_text(text: Column, rank_file: bytes) -> Column:
    """Token ids of a text column as little-endian unsigned 32-bit integers (binary)."""

    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(_loaded(rank_file).encode_all(texts.to_pylist()), pa.binary())

    return on_text(encode, "binary", text)


def decode_ids(ids: Column, rank_file: bytes) -> Column:
    """UTF-8 bytes of texts from their ids; null ids give null."""

    def decode(column: pa.Array) -> pa.Array:
        bpe = _loaded(rank_file)
        return pa.array([None if x is None else bpe.decode(x) for x in column.to_pylist()], pa.binary())

    return on_text(decode, "binary", ids)


def round_trip(text: Column, rank_file: bytes) -> Column:
    """Encode and decode each text in one pass; returns counts and digests of ids and bytes."""

    def digest(texts: pa.Array) -> pa.Array:
        bpe = _loaded(rank_file)
        ids = bpe.encode_all(texts.to_pylist())
        return struct_of(
            n_tokens=pa.array([len(x) // 4 for x in ids], pa.int64()),
            ids_sha256=pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
            decoded_sha256=pa.array([hashlib.sha256(bpe.decode(x)).hexdigest() for x in ids], pa.string()),
        )

    return on_text(digest, "struct<n_tokens:long,ids_sha256:string,decoded_sha256:string>", text)


def read_ranks(path: str | None = None) -> bytes:
    """The rank file's content; the default lies in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; one row per document with token count and digests."""
    docs = table(spark, data_dir, "documents")
    return docs.select("doc_id", round_trip(F.col("text"), read_ranks()).alias("r")).select("doc_id", "r.*")
