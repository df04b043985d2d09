"""Byte-level BPE with a rank queue over hierarchical bitmaps.

All pieces of a chunk are laid end to end as one linked list of tokens. A bucket per merge
rank holds the positions where that merge is possible, and a bitmap over bitmaps of the
non-empty buckets gives the lowest rank in a few operations, however long the text. A merge
adds its neighbours' new pairs to their buckets and leaves old entries behind, which are
skipped when their turn comes. So a pre-token of n bytes takes about n steps, not n squared.

Nearly all pre-tokens are short, and their merges do not depend on each other. They share
buckets of many ranks each, and every turn merges the lowest pair of each pre-token in the
lowest bucket, all at once.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.segments import PieceCodes
from taxilake.llm.tokens import run_starts, text_chunks

#: How the vocabulary's training text was split; merges never cross these matches.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WORD = 256  # buckets under one bit of the upper bitmap
_GAP = -1  # stands between pre-tokens
_GAP_BYTE = b"\xff"  # never in UTF-8
_SHORT = 255  # bytes of the longest pre-token merged side by side with others
_SPAN = 256  # ranks in a bucket that pre-tokens share
_ID = np.dtype(np.uint32)


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a vocabulary file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class RankQueue:
    """Positions, or arrays of them, by merge rank, lowest rank first."""

    def __init__(self, ranks: int):
        self.buckets: dict[int, list] = {}
        self.words = [0] * (ranks // _WORD + 1)
        self.top = 0

    def fill(self, rank: int, positions: list) -> None:
        """Add a rank's first positions."""
        self.buckets[rank] = positions
        self.words[rank // _WORD] |= 1 << rank % _WORD
        self.top |= 1 << rank // _WORD

    def push(self, rank: int, position: int | np.ndarray) -> None:
        bucket = self.buckets.get(rank)
        if bucket is None:
            self.fill(rank, [position])
        else:
            bucket.append(position)

    def pop(self) -> tuple[int, list]:
        """The lowest rank and its positions; they leave the queue."""
        word = (self.top & -self.top).bit_length() - 1
        bits = self.words[word]
        rank = word * _WORD + (bits & -bits).bit_length() - 1
        self.words[word] = bits = bits & (bits - 1)
        if not bits:
            self.top &= self.top - 1
        return rank, self.buckets.pop(rank)


class Encoder:
    """Byte-pair merges by the ranks of a vocabulary."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.size = max(ranks.values()) + 1
        tokens = [b""] * self.size
        for token, rank in ranks.items():
            tokens[rank] = token
        #: What each id stands for, and its decimal text after a space.
        self.tokens = pa.array(tokens, pa.large_binary())
        self.decimals = pa.array([b" %d" % i for i in range(self.size)], pa.large_binary())
        self.first = np.array([ranks.get(bytes([b]), _GAP) for b in range(255)] + [_GAP])
        #: The token that two adjacent ones make, by their ranks.
        self.merged = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left = ranks.get(token[:cut])
                if left is not None and (right := ranks.get(token[cut:])) is not None:
                    self.merged[left << 32 | right] = rank
        #: The same as sorted arrays, with a last pair that never occurs.
        self.keys = np.array(sorted(self.merged) + [np.iinfo(np.int64).max])
        self.made = np.array([self.merged[k] for k in self.keys[:-1].tolist()] + [_GAP])
        #: The same for two bytes.
        self.pairs = np.full((256, 256), _GAP)
        for token, rank in ranks.items():
            if len(token) == 2:
                self.pairs[token[0], token[1]] = rank

    def encode(self, pre_tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pre-tokens one after the other, and how many each has."""
        sizes = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        long = np.flatnonzero(sizes > _SHORT)
        if not len(long):
            return self._side_by_side(pre_tokens)
        short = np.flatnonzero(sizes <= _SHORT)
        ids, owners, counts = [], [], np.zeros(len(sizes), np.int64)
        for places, merge in ((short, self._side_by_side), (long, self._one_by_one)):
            own, counts[places] = merge([pre_tokens[i] for i in places])
            ids.append(own)
            owners.append(np.repeat(places, counts[places]))
        return np.concatenate(ids)[np.argsort(np.concatenate(owners), kind="stable")], counts

    def _side_by_side(self, pre_tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """``encode`` for many short pre-tokens."""
        data = np.frombuffer(_GAP_BYTE.join([b"", *pre_tokens, b""]), np.uint8)
        gaps = data == _GAP_BYTE[0]
        starts = np.flatnonzero(gaps)
        owner = np.cumsum(gaps) - 1
        tokens = self.first[data]
        after, before = np.arange(1, len(data) + 1), np.arange(-1, len(data) - 1)
        ranks = np.append(self.pairs[data[:-1], data[1:]], _GAP)  # of each token's pair with the next one
        queue = RankQueue(self.size // _SPAN + 1)

        def push(at: np.ndarray) -> None:
            at = at[ranks[at] >= 0]
            buckets = ranks[at] // _SPAN
            order = np.argsort(buckets, kind="stable")
            at, buckets = at[order], buckets[order]
            first = run_starts(buckets)
            cuts = first.tolist()
            for bucket, a, b in zip(buckets[first].tolist(), cuts, [*cuts[1:], len(at)]):
                queue.push(bucket, at[a:b])

        push(np.arange(len(data)))
        while queue.top:
            bucket, parts = queue.pop()
            at = np.concatenate(parts)
            at = at[ranks[at] // _SPAN == bucket]  # the others are stale: one of the two has merged since
            # by pre-token, rank and place
            keys = np.sort(owner[at] << 16 | ranks[at] % _SPAN << 8 | at - starts[owner[at]])
            keys = keys[run_starts(keys)]
            at = starts[keys >> 16] + (keys & 255)
            lowest = run_starts(keys >> 16)
            if len(lowest) < len(at):
                queue.push(bucket, np.delete(at, lowest))
            at = at[lowest]
            new = ranks[at]
            right = after[at]
            following, previous = after[right], before[at]
            tokens[at], tokens[right], ranks[right] = new, _GAP, _GAP
            after[at], before[following] = following, at
            ranks[at] = self._made_of(new, tokens[following])
            ranks[previous] = self._made_of(tokens[previous], new)
            push(np.concatenate((at, previous)))
        left = np.flatnonzero(tokens >= 0)
        return tokens[left], np.bincount(owner[left], minlength=len(pre_tokens))

    def _made_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The tokens that pairs make."""
        pairs = left << 32 | right
        place = np.searchsorted(self.keys, pairs)
        return np.where(self.keys[place] == pairs, self.made[place], _GAP)

    def _one_by_one(self, pre_tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """``encode`` for pre-tokens of any length."""
        data = np.frombuffer(_GAP_BYTE.join([*pre_tokens, b""]), np.uint8)
        tokens = self.first[data].tolist()
        after = list(range(1, len(tokens) + 1))
        before = list(range(-1, len(tokens) - 1))
        queue = RankQueue(self.size)
        push, find = queue.push, self.merged.get
        ranks = self.pairs[data[:-1], data[1:]]
        at = np.flatnonzero(ranks >= 0)
        at = at[np.argsort(ranks[at], kind="stable")]
        starts = run_starts(ranks[at]).tolist()
        for a, b in zip(starts, [*starts[1:], len(at)]):
            queue.fill(int(ranks[at[a]]), at[a:b].tolist())
        end = len(tokens)
        while queue.top:
            rank, positions = queue.pop()
            positions.sort()
            for k, i in enumerate(positions):
                left = tokens[i]
                j = after[i]
                if left < 0 or j >= end or tokens[j] < 0 or find(left << 32 | tokens[j]) != rank:
                    continue  # stale: one of the two has merged since
                tokens[i] = rank
                tokens[j] = _GAP
                after[i] = following = after[j]
                lowest = rank
                if following < end:
                    before[following] = i
                    if tokens[following] >= 0:
                        new = find(rank << 32 | tokens[following])
                        if new is not None:
                            push(new, i)
                            lowest = min(lowest, new)
                previous = before[i]
                if previous >= 0 and tokens[previous] >= 0:
                    new = find(tokens[previous] << 32 | rank)
                    if new is not None:
                        push(new, previous)
                        lowest = min(lowest, new)
                if lowest < rank:  # a lower merge became possible: it goes first
                    for later in positions[k + 1:]:
                        push(rank, later)
                    break
        owner = np.cumsum(data == _GAP_BYTE[0])
        left = np.flatnonzero(np.array(tokens) >= 0)
        return np.array(tokens)[left], np.bincount(owner[left], minlength=len(pre_tokens))


def _digests(parts: pa.LargeBinaryArray, counts: np.ndarray, skip: int = 0) -> pa.Array:
    """SHA-256 of each text, put together from its ``counts`` parts, without the first ``skip`` bytes."""
    _, places, data = parts.buffers()
    ends = np.frombuffer(places, np.int64, len(parts) + 1)[np.concatenate(([0], np.cumsum(counts)))].tolist()
    data = memoryview(data or b"")
    return pa.array([hashlib.sha256(data[a + skip:b]).hexdigest() for a, b in zip(ends, ends[1:])])


def encode_documents(docs: DataFrame, rank_file: str, pattern: str = PATTERN) -> DataFrame:
    """Encode every whole text and decode its ids again.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids with a space between them) and
    decoded_sha256 (of the bytes that the ids stand for). Null texts are empty and have no ids;
    bytes that are no UTF-8 read as U+FFFD.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(read_ranks(rank_file))
        # Python's own white space has four control characters more than Unicode's
        split = regex.compile(pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")).findall

        def encode(new: list[str]) -> list[bytes]:
            cut = [split(p) for p in new]
            ids, counts = encoder.encode([p.encode() for parts in cut for p in parts])
            ends = np.concatenate(([0], np.cumsum(counts)))[np.cumsum([0, *map(len, cut)])] * _ID.itemsize
            codes, ends = ids.astype(_ID).tobytes(), ends.tolist()
            return [codes[a:b] for a, b in zip(ends, ends[1:])]

        pieces = PieceCodes(encode)
        for batch in batches:
            for start, texts in text_chunks(batch):
                codes = pieces.of([t.decode(errors="replace") for t in texts])
                counts = np.array([len(c) // _ID.itemsize for c in codes])
                ids = pa.array(np.frombuffer(b"".join(codes), _ID))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.array(counts, pa.int64()),
                     _digests(encoder.decimals.take(ids), counts, 1), _digests(encoder.tokens.take(ids), counts)],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids of all documents, as digests, and of what they decode to.

    The ranks are the file ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR names.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
