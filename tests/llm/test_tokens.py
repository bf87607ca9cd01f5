"""Byte-level BPE and token files against the libraries that define them."""

import base64
import os

import numpy as np
import pytest
import tiktoken
from tests.llm.rows import ODD_TEXTS, documents
from tokenizers import Tokenizer

from pitwall.llm import byte_bpe, token_files
from pitwall.llm.elias_fano import EliasFano
from pitwall.session import new_folder

PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_bpe_equals_library_and_round_trips(spark):
    ranks = byte_bpe.read_ranks(vocabulary("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=PATTERN, special_tokens={}, mergeable_ranks={
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())})
    docs = documents(spark, ODD_TEXTS, n_tokens="replaced", other="kept")
    encoded = byte_bpe.encode_texts(docs, ranks)
    rows = byte_bpe.decode_tokens(encoded, ranks).orderBy("doc_id").collect()
    assert len(rows) == len(ODD_TEXTS)
    for row, text in zip(rows, ODD_TEXTS, strict=True):
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert ids == library.encode_ordinary(text or "") and row.n_tokens == len(ids)
        assert bytes(row.decoded) == (text or "").encode() and row.other == "kept"


@pytest.mark.parametrize("values", [[], [0], [0, 0, 0], [5, 5, 9, 1000], [2**40]])
def test_elias_fano_returns_each_value(values):
    packed = EliasFano.encode(np.array(values))
    copy = EliasFano.from_bytes(memoryview(packed.to_bytes()), packed.parts())
    assert copy.all().tolist() == values == [copy.select(i) for i in range(len(values))]


def test_elias_fano_over_many_samples():
    values = np.cumsum(np.random.default_rng(0).integers(0, 5000, 3000))
    packed = EliasFano.encode(values)
    assert [packed.select(i) for i in range(3000)] == values.tolist() == packed.all().tolist()


@pytest.mark.parametrize("by_word", [True, False])
def test_token_files_hold_all_documents_in_order(spark, by_word):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    folder = new_folder(spark, "token-files")
    manifest = token_files.write_token_files(
        documents(spark, ODD_TEXTS).repartition(3), folder, byte_bpe.read_ranks(path), end_id=1,
        by_word=by_word, file_tokens=50)
    rows = token_files.read_token_files(manifest, folder, "ids array<int>",
                                        lambda ids: (ids.tolist(),)).orderBy("doc_id").collect()
    start = 0
    assert len(rows) == len(ODD_TEXTS)
    for row, text in zip(rows, ODD_TEXTS, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        start += len(ids)


def test_no_documents_give_no_files(spark):
    folder = new_folder(spark, "token-files")
    tokenizer = byte_bpe.read_ranks(vocabulary("word_bpe_49k.json"))
    manifest = token_files.write_token_files(documents(spark, []), folder, tokenizer)
    assert manifest.count() == 0
