"""Best-fit packing of documents into training sequences of several permitted lengths.

Documents are dealt by hash into groups of a bounded number of pieces, and each group is
packed on its own, longest pieces first. A piece goes into the open sequence with the least
room that holds it. Otherwise a new one opens, of the length that the pieces still to come
would fill with the least waste; at the end each sequence shrinks to the smallest permitted
length that holds its contents. Only lengths travel, never texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.bpe import PATTERN, read_ranks
from taxilake.llm.tokens import text_chunks
from taxilake.session import state_root

LENGTHS = (512, 1024, 2048, 4096)
#: Pieces in a packing group, on average.
GROUP_PIECES = 20_000
_LOOK_AHEAD = 4


def word_tokens(text: Column) -> Column:
    """White-space words of a text and one end token; a null text has the end token only."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long") + 1


def _waste(room: int, left: int, counts: np.ndarray) -> int:
    """Room that stays empty when the longest fitting pieces still to come are put in.

    ``left`` has a bit for every length that still occurs, ``counts`` how often.
    """
    used: dict[int, int] = {}
    for _ in range(_LOOK_AHEAD):
        fits = (left & ((1 << (room + 1)) - 1)).bit_length() - 1
        if fits <= 0 or used.get(fits, 0) >= counts[fits]:
            break
        used[fits] = used.get(fits, 0) + 1
        room -= fits
    return room


def pack(sizes: np.ndarray, lengths: Sequence[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For pieces in falling order of size: their bin, their offset in it, and each bin's length."""
    lengths = sorted(lengths)
    counts = np.bincount(sizes, minlength=lengths[-1] + 1)
    left = sum(1 << int(n) for n in np.flatnonzero(counts))
    open_bins: dict[int, list[int]] = {}  # by free room
    rooms = 0  # a bit for every free room that some bin has
    capacity, filled = [], []
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    for i, size in enumerate(sizes.tolist()):
        counts[size] -= 1
        if not counts[size]:
            left &= ~(1 << size)
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                rooms &= ~(1 << room)
        else:
            room = min((n for n in lengths if n >= size), key=lambda n: (_waste(n - size, left, counts) / n, -n))
            chosen = len(capacity)
            capacity.append(room)
            filled.append(0)
        bins[i], offsets[i] = chosen, filled[chosen]
        filled[chosen] += size
        if room > size:
            open_bins.setdefault(room - size, []).append(chosen)
            rooms |= 1 << (room - size)
    fitted = np.array(lengths)[np.searchsorted(lengths, filled)] if filled else np.empty(0, np.int64)
    return bins, offsets, fitted


def pack_documents(docs: DataFrame, lengths: Sequence[int] = LENGTHS, n_tokens: Column | None = None,
                   group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place every token of ``docs`` in a sequence of one of ``lengths`` tokens.

    Returns a row per piece: doc_id, piece (0 but for documents longer than the longest
    length, which are cut into full sequences and a rest), n_tokens, sequence_id,
    sequence_offset and sequence_length. ``n_tokens`` defaults to words and an end token.
    Rows that repeat an id or have none are packed each; a document of no tokens takes no place.
    """
    longest = max(lengths)
    sized = docs.select("doc_id", (word_tokens(F.col("text")) if n_tokens is None else n_tokens).alias("total"))
    pieces = (sized.where("total > 0")
              .select("doc_id", "total", F.posexplode(F.expr(f"sequence(1, (total + {longest - 1}) div {longest})"))
                      .alias("piece", "_n"))
              .select("doc_id", F.col("piece").cast("long").alias("piece"),
                      F.least(F.lit(longest), F.col("total") - F.col("piece") * longest).alias("n_tokens")))
    total = pieces.count()
    groups = max(1, -(-total // group_pieces))

    def run(key: tuple, part: pa.Table) -> pa.Table:
        part = part.sort_by([("n_tokens", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        bins, offsets, fitted = pack(part["n_tokens"].to_numpy(), lengths)
        return pa.table({
            "doc_id": part["doc_id"], "piece": part["piece"], "n_tokens": part["n_tokens"],
            "sequence_id": (key[0].as_py() << 32) + bins, "sequence_offset": offsets, "sequence_length": fitted[bins]})

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "n_tokens"), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece bigint, n_tokens bigint, sequence_id bigint, sequence_offset bigint, "
             "sequence_length bigint")


def token_counts(docs: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, n_tokens) of every row of ``docs``: its text's byte-level BPE tokens and an end token.

    Bytes that are no UTF-8 read as U+FFFD.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encode = tiktoken.Encoding("counts", pat_str=PATTERN, mergeable_ranks=read_ranks(rank_file),
                                   special_tokens={}).encode_ordinary
        for batch in batches:
            counts = [len(encode(t.decode(errors="replace"))) + 1 for _, texts in text_chunks(batch) for t in texts]
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    kept = docs.select("doc_id", "text")
    return kept.mapInArrow(run, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, n_tokens bigint")


def pack_by_tokenizer(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Pack ``docs`` by the tokens that a model reads.

    ``rank_file`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    state_root(docs.sparkSession)
    return pack_documents(token_counts(docs, rank_file).checkpoint(), n_tokens=F.col("n_tokens"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in the packed training sequences."""
    return pack_by_tokenizer(spark.read.parquet(f"{source_dir}/documents.parquet"))
