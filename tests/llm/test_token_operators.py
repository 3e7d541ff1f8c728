"""Word encoding, packed token files, byte pairs and packing, against the plain libraries."""

import hashlib
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from bundlelytics.llm import bytepairs, idwords, packing, wordcodes
from bundlelytics.llm import textarrays as ta
from bundlelytics.session import scratch_path

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Made-up texts with odd white space, contractions, repeated rows and a long word.
TEXTS = [(3, "It's we'll\n\n  'twas 12 a<|endoftext|>b"), (1, None), (2, ""), (2, ""), (None, "no id"), (5, "é中😀 \t x" * 40), (4, "ab" * 700)]
SCHEMA = "doc_id bigint, text string, ids string, n_tokens int, length int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash", 7, 7) for i, t in TEXTS], SCHEMA)


def encode(text):
    return wordcodes.encoder(wordcodes.tokenizer_file("byte_bpe_50k.json")).tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=60)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="astrelvdm'' \n\t12!é中　\xa0😀", max_size=30)), max_size=8))
def test_pieces_start_where_the_pattern_matches(texts):
    points, bounds = ta.code_points(pa.array(texts, pa.string()))
    wanted = [m.start() + bounds[k] for k, t in enumerate(texts) for m in regex.finditer(PATTERN, t or "")]
    assert wordcodes.piece_starts(points, bounds).tolist() == wanted


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50000) | st.integers(0, 3), max_size=700))
def test_packed_ids_come_back(values):
    ids = np.array(values, np.uint64)
    starts, _ = idwords.block_bounds(np.array([0, len(ids) // 3, len(ids)]))
    words, at, escapes = idwords.pack(ids, starts)
    assert idwords.unpack(words, at[:-1], np.diff(np.append(starts, len(ids))), escapes).tolist() == values


def test_token_files_hold_all_documents_in_order(spark, docs):
    path = scratch_path(spark, "files")
    idwords.write_token_files(docs, path, wordcodes.tokenizer_file("byte_bpe_50k.json"), end_id=0)
    rows = idwords.read_token_files(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 1, 2, 2, 3, 4, 5]
    at, texts = 0, dict(TEXTS)
    for r in rows:
        ids = [*encode(texts[r.doc_id]), 0]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (at, len(ids), ids)
        at += len(ids)


def test_byte_pairs_equal_the_plain_encoding(spark, docs):
    ranks = bytepairs.read_ranks(wordcodes.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    plain = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    read = lambda rows: rows.mapInArrow(bytepairs._digests, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string").collect()
    rows = read(bytepairs.encoded_words(docs, ranks))
    assert read(bytepairs.encoded_words(docs.limit(0), ranks)) == []
    digest = lambda data: hashlib.sha256(data).hexdigest()
    wanted = [(i, len(ids), digest(",".join(map(str, ids)).encode()), digest((t or "").encode()))
              for i, t in TEXTS for ids in [plain.encode_ordinary(t or "")]]
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, wanted))


def test_merges_equal_the_plain_encoding_fast_and_in_long_words():
    ranks = bytepairs.read_ranks(wordcodes.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    plain = tiktoken.Encoding("own", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    merges, rng = bytepairs.Merges(ranks), np.random.default_rng(1)
    # Made-up words of frequent letters; the last ones are longer than those merged together.
    words = ["".join(rng.choice(list("aeinrstoldé中 "), n)) for n in [*rng.integers(1, 30, 5000), 199, 201, 3000]] + ["a" * 5000, "ab" * 150]
    assert merges.encode([w.encode() for w in words]).to_pylist() == [plain.encode_ordinary(w) for w in words]
    start = time.process_time()
    assert len(merges.encode([b"ab" * 100_000])) == 1
    assert time.process_time() - start < 30  # a step over the whole word for each merge takes minutes


def test_plan_uses_every_length_once():
    lengths = np.minimum(64, np.random.default_rng(1).lognormal(3, 1, 4000).astype(int) + 1)
    counts = np.bincount(lengths, minlength=65)
    used = np.zeros(65, int)
    plan = packing.plan_sequences(counts, 64)
    for pattern, n in plan:
        assert sum(pattern) <= 64
        for length in pattern:
            used[length] += n
    assert used.tolist() == counts.tolist()
    assert sum(n for _, n in plan) <= 1.01 * lengths.sum() / 64 + 1


def test_packed_sequences_have_no_gaps(spark, docs):
    rows = packing.packed_pieces(docs, size=64).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 64
    ids = [*encode(dict(TEXTS)[5]), 2]
    for r in (r for r in rows if r.doc_id == 5):
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes())
    assert sum(r.length for r in rows) == sum(len(encode(t)) + 1 for _, t in TEXTS)
    assert packing.packed_pieces(docs.limit(0)).count() == 0
