"""Token-id files: one zstandard frame per document, a shared dictionary, and an index.

A file holds, in ascending order of document id: the magic word, the hash of the
dictionary its frames need and the bytes of one id; the frames; a column-wise index of
document ids, frame ends and token counts; and the index's size. A reader fetches one
document by its index entry and decompresses nothing else. The dictionary is trained on
the serialized ids of a bounded sample and stored beside the files under its hash.

Files lie on a mount that all workers share. They are written under a temporary name and
renamed, so a task that runs again leaves one whole file.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.ngram_lm import shared_path
from taxilake.llm.segments import PieceCodes
from taxilake.llm.tokens import text_chunks
from taxilake.session import state_root

END_ID = 2
#: Documents that the shared dictionary is trained on, at most.
SAMPLE_DOCS = 2_000
DICTIONARY_BYTES = 64 << 10
#: Bytes of text whose ids share a file, about.
FILE_BYTES = 32 << 20
#: Pieces whose codes a task keeps: about those of one file.
KEPT_PIECES = 800_000
_HEAD = "<4s16sH"
_HEAD_BYTES = struct.calcsize(_HEAD)
_MAGIC = b"TOK1"
_WORD_AND_SIGNS = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ʯ]+)([!-&(-/:-@\[-`{-~]*)")


@dataclass(frozen=True)
class TokenFiles:
    """Where a set of token files lies, and the type and dictionary of its ids."""

    folder: str
    id_type: str
    dictionary: bytes

    @property
    def key(self) -> bytes:
        return hashlib.blake2b(self.dictionary, digest_size=16).digest()

    def frames(self) -> zstandard.ZstdCompressionDict | None:
        return zstandard.ZstdCompressionDict(self.dictionary) if self.dictionary else None


# -- encoding -----------------------------------------------------------------

def _byte_letters() -> dict[int, str]:
    """The letter that byte-level BPE writes for each byte: its own if it shows, else one from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return {b: chr(b if b in shown else next(hidden)) for b in range(256)}


def _encoder(tokenizer_file: str, id_type: str) -> PieceCodes:
    """Codes of pieces as serialized ids, from the tokenizers library.

    A word of Latin letters and the signs after it are a pre-token each under byte-level BPE, so
    they go straight to its merges, each once. Whatever else a piece is takes the whole way.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_file(tokenizer_file)
    merge, letters, known = tokenizer.model.tokenize, _byte_letters(), {}
    code = np.dtype(id_type).char
    simple = tokenizer.normalizer is None and isinstance(tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel)

    def part(text: str) -> bytes:
        found = known.get(text)
        if found is None:
            written = text.encode().decode("latin-1").translate(letters)
            found = known[text] = array(code, [t.id for t in merge(written)]).tobytes()
        return found

    def encode(new: list[str]) -> list[bytes]:
        if len(known) > KEPT_PIECES:
            known.clear()
        found, others = {}, []
        for piece in new:
            plain = _WORD_AND_SIGNS.fullmatch(piece) if simple else None
            if plain:
                word, signs = plain.groups()
                found[piece] = part(word) + part(signs) if signs else part(word)
            else:
                others.append(piece)
        for piece, e in zip(others, tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            found[piece] = array(code, e.ids).tobytes()
        return [found[p] for p in new]

    return PieceCodes(encode, KEPT_PIECES)


def _encode_texts(tokenizer_file: str, id_type: str):
    """(doc_id, ids as bytes) of every row of a batch; bytes that are no UTF-8 read as U+FFFD."""
    codes = _encoder(tokenizer_file, id_type)
    end = np.array([END_ID], id_type).tobytes()

    def run(batch: pa.RecordBatch) -> Iterator[tuple[int | None, bytes]]:
        for start, texts in text_chunks(batch):
            ids = batch.column(0).slice(start, len(texts)).to_pylist()
            yield from zip(ids, [c + end for c in codes.of([t.decode(errors="replace") for t in texts])])

    return run


def train_dictionary(docs: DataFrame, tokenizer_file: str, id_type: str, limit: int = SAMPLE_DOCS) -> bytes:
    """A zstandard dictionary for serialized ids, from documents chosen by the hash of their id."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encode_texts(tokenizer_file, id_type)
        for batch in batches:
            yield pa.record_batch([pa.array([ids[:DICTIONARY_BYTES] for _, ids in encode(batch)], pa.binary())], ["ids"])

    hashed = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("h"))
    # hashes are chosen first, so only the sample's texts move
    chosen = hashed.select("h").distinct().orderBy("h").limit(limit)
    sample = hashed.join(F.broadcast(chosen), "h").groupBy("h").agg(F.first("text").alias("text"))
    frames = [bytes(r["ids"]) for r in sample.select("h", "text").mapInArrow(run, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sorted(frames)).as_bytes()
    except zstandard.ZstdError:  # too few or too short documents for one
        return b""


# -- files --------------------------------------------------------------------

_FILE = "file string, first_id bigint, docs bigint, tokens bigint"


def _write_partition(files: TokenFiles, tokenizer_file: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = os.path.join(files.folder, f"{uuid.uuid4().hex}.part")
        ids, counts, ends, at = [], [], [], _HEAD_BYTES
        encode = _encode_texts(tokenizer_file, files.id_type)
        press = zstandard.ZstdCompressor(level=1, dict_data=files.frames()).compress
        width = np.dtype(files.id_type).itemsize
        with open(own, "wb") as out:
            out.write(struct.pack(_HEAD, _MAGIC, files.key, width))
            for batch in batches:
                for doc_id, data in encode(batch):
                    at += out.write(press(data))
                    ids.append(doc_id)
                    counts.append(len(data) // width)
                    ends.append(at)
            index = pa.record_batch([pa.array(ids, pa.int64()), pa.array(ends, pa.int64()),
                                     pa.array(counts, pa.int64())], names=["doc_id", "end", "n_tokens"])
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, index.schema) as stream:
                stream.write_batch(index)
            packed = sink.getvalue().to_pybytes()
            out.write(packed + struct.pack("<Q", len(packed)))
        if not ids:
            os.remove(own)  # this task's own, still nameless file
            return
        name = f"{files.key.hex()[:8]}-{uuid.uuid4().hex}.tok"
        os.replace(own, os.path.join(files.folder, name))
        yield pa.record_batch([pa.array([name]), pa.array([ids[0]], pa.int64()), pa.array([len(ids)]),
                               pa.array([sum(counts)])], names=["file", "first_id", "docs", "tokens"])

    return run


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str | None = None) -> tuple[TokenFiles, DataFrame]:
    """Encode every whole text of ``docs`` into token files in a new folder.

    Returns the files' description and a table of them (file, docs, tokens, and start,
    the ids in all files before). Null texts have only the end id; documents without an
    id come first, and those that share one stand side by side.
    """
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    folder = os.path.join(shared_path(folder or state_root(spark)), f"tokens-{uuid.uuid4().hex}")
    os.makedirs(folder)
    id_type = "<u2" if Tokenizer.from_file(tokenizer_file).get_vocab_size() <= 1 << 16 else "<u4"
    files = TokenFiles(folder, id_type, train_dictionary(docs, tokenizer_file, id_type))
    with open(os.path.join(folder, f"{files.key.hex()}.dict"), "wb") as out:
        out.write(files.dictionary)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # texts are put in order first: range partitioning reads its input twice, and encoding is dear
    written = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange(max(1, -(-size // FILE_BYTES)), "doc_id", F.xxhash64("text"))
               .sortWithinPartitions("doc_id", F.xxhash64("text"))
               .mapInArrow(_write_partition(files, tokenizer_file), _FILE)).collect()  # a row per file
    rows, start = [], 0
    # files follow each other by their place in the range partitioning, which collect() keeps
    for r in written:
        rows.append((r["file"], r["docs"], r["tokens"], start))
        start += r["tokens"]
    return files, spark.createDataFrame(rows, "file string, docs bigint, tokens bigint, start bigint")


def _open(files: TokenFiles, name: str) -> tuple[memoryview, pa.RecordBatch]:
    """A mapped file and its index."""
    data = memoryview(np.memmap(os.path.join(files.folder, name), np.uint8, "r"))
    magic, key, size = struct.unpack(_HEAD, data[:_HEAD_BYTES])
    if magic != _MAGIC or key != files.key or size != np.dtype(files.id_type).itemsize:
        raise ValueError(f"{name} is no token file of this dictionary")
    (length,) = struct.unpack("<Q", data[-8:])
    return data, pa.ipc.open_stream(pa.py_buffer(data[-8 - length:-8])).read_next_batch()


def read_document(files: TokenFiles, name: str, doc_id: int) -> np.ndarray | None:
    """One document's ids, by its index entry; None where the file lacks it."""
    data, index = _open(files, name)
    at = np.flatnonzero(index.column("doc_id").to_numpy(zero_copy_only=False) == doc_id)
    if not len(at):
        return None
    ends = np.append(_HEAD_BYTES, index.column("end").to_numpy())
    frame = data[ends[at[0]]:ends[at[0] + 1]]
    return np.frombuffer(zstandard.ZstdDecompressor(dict_data=files.frames()).decompress(frame), files.id_type)


def read_tokens(files: TokenFiles, table: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, from the files themselves."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor(dict_data=files.frames()).decompress
        for batch in batches:
            for name, before in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                data, index = _open(files, name)
                counts, sums, begin = [], [], _HEAD_BYTES
                for end in index.column("end").to_pylist():
                    ids = np.frombuffer(expand(data[begin:end]), files.id_type)
                    counts.append(len(ids))
                    sums.append(zlib.crc32(ids.astype("<u4")))
                    begin = end
                starts = before + np.cumsum(counts) - counts
                yield pa.record_batch([index.column("doc_id"), pa.array(starts), pa.array(counts, pa.int64()),
                                       pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    n = max(1, table.count())
    return (table.select("file", "start").repartition(n, "file")
            .mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))


def tokenized_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode all documents into token files and describe each as read back.

    The vocabulary is the file ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    files, table = write_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_tokens(files, table)
