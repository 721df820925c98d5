import tracemalloc

import numpy as np
import pytest
from tokenizers import Tokenizer

from tradelake.llm import packing, token_files
from tradelake.llm.tokens import read_vocabulary
from tradelake.session import fresh_dir


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="module")
def expected(rows, vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary)
    return sorted((r[0], tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [2]) for r in rows)


def ids(data):
    return np.frombuffer(data, "<u4").tolist()


def test_packing_holds_every_token_once(docs, expected):
    pieces = packing.pack_documents(docs, read_vocabulary()).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        assert len(ids(p.ids)) == p.length
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for doc_id, tokens in expected:
        if doc_id != 3:  # two rows share this id
            own = sorted(by_doc[doc_id], key=lambda p: p.start)
            assert [i for p in own for i in ids(p.ids)] == tokens
            assert {p.doc_tokens for p in own} == {len(tokens)}
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(p.length for p in own[:i]) for i in range(len(own))]
        size = sum(p.length for p in own)
        assert size <= 4096 and size & (size - 1) == 0
    assert sum(p.length for p in pieces) == sum(len(t) for _, t in expected)


def test_cut_ids_leave_no_memory_behind():
    numbers = np.arange(1 << 20, dtype=np.uint32)
    begin, length = np.array([1 << 19, 0]), np.array([1 << 19, 1 << 19])
    tracemalloc.start()
    try:
        first, second = packing.cut_ids(numbers, begin, length).to_pylist()
        assert ids(first) == numbers[1 << 19 :].tolist() and ids(second) == numbers[: 1 << 19].tolist()
        del first, second
        assert tracemalloc.get_traced_memory()[0] < numbers.nbytes // 2
    finally:
        tracemalloc.stop()


def test_differencing_balances_windows():
    sizes = np.random.default_rng(0).integers(1, 4096, 300)
    sums = np.bincount(packing.karmarkar_karp(sizes, 20), sizes, 20)
    assert sums.sum() == sizes.sum() and sums.max() - sums.min() < 20


@pytest.mark.parametrize("low, high", [(1, 300), (2100, 2200), (1, 4096), (3000, 20_000)])
def test_windows_are_added_until_all_fit(low, high):
    sizes = np.random.default_rng(1).integers(low, high, 200)
    rest = sizes[sizes % 4096 > 0] % 4096
    window, sums = packing.fitting_windows(rest, 4096)
    assert np.array_equal(np.bincount(window, rest, len(sums)), sums) and sums.max() <= 4096
    doc, start, length, sequence, offset = packing.pack(sizes).T
    assert np.array_equal(np.bincount(doc, length), sizes)
    ends = np.bincount(sequence, length).astype(int)
    assert ends.sum() == sizes.sum() and (ends == 4096).sum() >= sizes.sum() // 4096
    for at, counts in ((doc, start), (sequence, offset)):  # pieces follow each other without gaps
        order = np.lexsort([counts, at])
        first = np.r_[True, np.diff(at[order]) > 0]
        assert np.array_equal(counts[order][1:], np.where(first[1:], 0, (counts + length)[order][:-1])) and counts[order][0] == 0


def test_token_files_return_what_was_written(spark, docs, expected, vocabulary):
    path = fresh_dir(spark, "tokens_test")
    token_files.write_tokens(docs, path, vocabulary)
    found = sorted(token_files.read_tokens(spark, path).collect(), key=lambda r: r.start)
    assert [(r.doc_id, ids(r.ids)) for r in found] == expected
    assert [r.start for r in found] == [sum(len(t) for _, t in expected[:i]) for i in range(len(expected))]


def test_empty_tables(spark, none, vocabulary):
    assert packing.pack_documents(none, vocabulary).count() == 0
    path = fresh_dir(spark, "tokens_test")
    token_files.write_tokens(none, path, vocabulary)
    assert token_files.read_tokens(spark, path).count() == 0


@pytest.mark.parametrize("counts", [[0, 5], [1, 1], [2**k for k in range(40)], list(range(300))])
def test_code_is_a_prefix_code_of_bounded_length(counts):
    lengths = token_files.code_lengths(np.array(counts))
    used = lengths[lengths > 0].astype(float)
    assert (lengths > 0).tolist() == [c > 0 for c in counts]
    assert lengths.max() <= token_files.MAX_BITS and (2.0**-used).sum() <= 1
