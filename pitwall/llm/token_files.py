"""Token files for training: concatenated ids with compressed document boundaries.

A file holds the ids of many documents, one after the other in ascending
document order, in the smallest of two or four bytes an id. Where each document starts and
which document it is are Elias-Fano sequences, so the index takes a few bits a
document instead of two 64-bit numbers.

Layout: ``MAGIC``, the header's length (4 bytes), a JSON header, the sequence
of boundaries, the sequence of document ids, the token ids.

A task writes each file under a name of its own and reports it in a manifest
table. Only files in the manifest count: what a lost or repeated task leaves
behind is never read.
"""

from __future__ import annotations

import json
import os
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pitwall.llm.batches import slices
from pitwall.llm.elias_fano import EliasFano

MAGIC = b"TOKF"
#: A file is closed once it holds this many ids.
FILE_TOKENS = 4_000_000
#: Encoded words that a Python worker remembers.
MEMO_SIZE = 600_000
#: Words that the tokenizer gets in one call, which costs less than one by one.
TOGETHER = 32
MANIFEST = "part int, file int, path string, n_docs long, n_tokens long"


class WordEncoder:
    """Token ids of texts as packed bytes.

    With ``by_word``, each distinct word is encoded once. That is right for
    tokenizers that drop white space and never merge across it.
    """

    def __init__(self, tokenizer_file: bytes, end_id: int | None, by_word: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already has a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(tokenizer_file)
        largest = max(self.tokenizer.get_vocab_size(with_added_tokens=True) - 1, end_id or 0)
        self.dtype = np.dtype("<u2" if largest < 1 << 16 else "<u4")
        self.end = b"" if end_id is None else np.array([end_id], self.dtype).tobytes()
        self.by_word = by_word
        self.memo: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.dtype).tobytes() for e in found]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        groups = [words[i:i + TOGETHER] for i in range(0, len(words), TOGETHER)]
        encoded: list[bytes] = []
        for group, found in zip(groups, self.tokenizer.encode_batch(
                [" ".join(group) for group in groups], add_special_tokens=False), strict=True):
            ids, at, firsts = np.array(found.ids, self.dtype), 0, []
            for word in group:
                tokens = map(found.char_to_token, range(at, at + len(word)))
                firsts.append(next((token for token in tokens if token is not None), None))
                at += len(word) + 1
            end, parts = len(ids), []
            for first in reversed(firsts):  # None: a word without tokens
                parts.append(b"" if first is None else ids[first:end].tobytes())
                end = end if first is None else first
            encoded += reversed(parts)
        return encoded

    def encode(self, texts: list[str | None]) -> list[bytes]:
        if not self.by_word:
            return [ids + self.end for ids in self._encode([t or "" for t in texts])]
        split = [(t or "").replace("\n", " ").split(" ") for t in texts]
        if len(self.memo) > MEMO_SIZE:
            self.memo.clear()
        new = [w for w in set().union(*split) if w not in self.memo]
        self.memo.update(zip(new, self._encode_words(new), strict=True))
        return [b"".join(map(self.memo.__getitem__, words)) + self.end for words in split]


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: bytes, end_id: int | None, by_word: bool) -> WordEncoder:
    return WordEncoder(tokenizer_file, end_id, by_word)


def pack_file(doc_ids: list[int | None], ids: list[bytes], dtype: np.dtype) -> bytes:
    """The bytes of one file; null document ids come first."""
    ends = np.cumsum([0] + [len(x) // dtype.itemsize for x in ids])
    known = np.array([d for d in doc_ids if d is not None], np.int64)
    least = int(known[0]) if len(known) else 0
    bounds, names = EliasFano.encode(ends), EliasFano.encode(known - least)
    header = json.dumps({"id_bytes": dtype.itemsize, "null_ids": len(doc_ids) - len(known),
                         "first_doc": least, "bounds": bounds.parts(),
                         "docs": names.parts()}).encode()
    return b"".join([MAGIC, struct.pack("<I", len(header)), header, bounds.to_bytes(),
                     names.to_bytes(), *ids])


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, data: bytes | memoryview):
        data = memoryview(data)
        if data[:4] != MAGIC:
            raise ValueError("not a token file")
        at = 8 + struct.unpack("<I", data[4:8])[0]
        self.header = json.loads(bytes(data[8:at]))
        self.bounds = EliasFano.from_bytes(data[at:], self.header["bounds"])
        at += len(self.bounds.to_bytes())
        self.docs = EliasFano.from_bytes(data[at:], self.header["docs"])
        at += len(self.docs.to_bytes())
        self.ids = np.frombuffer(data[at:], f"<u{self.header['id_bytes']}")

    def __len__(self) -> int:
        return self.bounds.count - 1

    def doc_ids(self) -> list[int | None]:
        known = self.docs.all() + self.header["first_doc"]
        return [None] * self.header["null_ids"] + known.tolist()

    def tokens(self, i: int) -> np.ndarray:
        """Ids of the file's document ``i``."""
        return self.ids[self.bounds.select(i):self.bounds.select(i + 1)]


def write_token_files(df: DataFrame, folder: str, tokenizer_file: bytes, end_id: int | None = None,
                      by_word: bool = False, doc_id: str = "doc_id", text: str = "text",
                      file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Write the ids of every whole text under ``folder``; return the manifest.

    ``folder`` is shared by all executors: a path or an address that
    ``pyarrow.fs`` can open. Documents are in ascending order of ``doc_id``, an
    integer, nulls first and ties by text; repeated rows are all written. A
    null text counts as empty and holds only the end id, if there is one. No
    rows give an empty manifest. Other columns are ignored.

    The manifest has a row for each file, in document order by ``part`` and
    ``file``, with ``start``, the number of ids in all files before it.
    """
    tie = F.xxhash64("text")
    ordered = (df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
                 .repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie, "text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file, end_id, by_word)
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        part, number = TaskContext.get().partitionId(), 0
        names: list[int | None] = []
        ids: list[bytes] = []

        def close() -> pa.RecordBatch:
            nonlocal number
            path = f"{root}/{part:06d}-{number:04d}-{uuid.uuid4().hex}.tok"
            with store.open_output_stream(path) as f:
                f.write(pack_file(names, ids, encoder.dtype))
            row = {"part": part, "file": number, "path": path, "n_docs": len(names),
                   "n_tokens": sum(map(len, ids)) // encoder.dtype.itemsize}
            number += 1
            names.clear()
            ids.clear()
            return pa.RecordBatch.from_pylist([row], pa.schema(
                [("part", pa.int32()), ("file", pa.int32()), ("path", pa.string()),
                 ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

        size = 0
        for rows in slices(batches):
            names += rows.column("doc_id").to_pylist()
            new = encoder.encode(rows.column("text").to_pylist())
            ids += new
            size += sum(map(len, new))
            if size >= file_tokens * encoder.dtype.itemsize:
                yield close()
                size = 0
        if names:
            yield close()

    table = f"{folder}/manifest"
    ordered.mapInArrow(write, MANIFEST).write.parquet(table)
    # One short row for each file of millions of ids: small enough for one task.
    before = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)
    return df.sparkSession.read.parquet(table).withColumn(
        "start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame, folder: str, added: str, compute) -> DataFrame:
    """One row for each document of the files in ``manifest``.

    The rows hold ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and the columns of the DDL text ``added``, which ``compute``
    returns as a tuple for the array of a document's ids.
    """
    extra = StructType.fromDDL(added)
    schema = StructType([StructField(n, LongType()) for n in ("doc_id", "start", "n_tokens")]
                        + extra.fields)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        store, _ = fs.FileSystem.from_uri(folder)
        for rows in batches:
            for path, start in zip(rows.column("path").to_pylist(),
                                   rows.column("start").to_pylist(), strict=True):
                with store.open_input_file(path) as f:
                    tokens = TokenFile(f.read())
                bounds = tokens.bounds.all()
                docs = (tokens.ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True))
                columns = [tokens.doc_ids(), start + bounds[:-1], np.diff(bounds),
                           *zip(*map(compute, docs), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(columns, to_arrow_schema(schema),
                                                         strict=True)], names=schema.names)

    spread = manifest.select("path", "start").repartition(F.col("path"))
    return spread.mapInArrow(read, schema)
