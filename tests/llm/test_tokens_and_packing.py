"""Tokenisation, packing and token matrices against the tokenizer libraries and
brute-force rules.  All texts here are made up for the tests."""

from __future__ import annotations

import os
import re
import zlib
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from lendstar.llm import best_fit, byte_bpe, piece_counts, sampled_pieces, token_matrices
from lendstar.llm.byte_bpe import shared_bpe
from lendstar.llm.pieces import load_pieces

FOLDER = Path(os.environ["TOKENIZER_DIR"])
BPE = (FOLDER / "byte_bpe_50k.json").read_text()
PIECES = (FOLDER / "piece_bpe_32k.model").read_bytes()
ODD = [None, "", " ", "a", "  two  spaces \n\t x ", "same", "same", "▁mark▁", "日本語 ไทย 😀", "<|endoftext|>", "a  <|endoftext|> b", "<|endoftext|>" * 300, "it's we'll 12.5%", "x" * 3000, "word " * 3000]
TEXTS = st.text(st.characters(exclude_categories=["Cs"]), max_size=60)


def table(spark, texts, key_of=lambda i: i):
    return spark.createDataFrame([(key_of(i), x, "clash") for i, x in enumerate(texts)], "doc_id bigint, text string, piece string")


@pytest.fixture(scope="module")
def reference_bpe():
    return Tokenizer.from_str(BPE)


@settings(max_examples=200, deadline=None)
@given(st.one_of(TEXTS, st.lists(st.sampled_from(["<|endoftext|>", "<|endof", "text|>", " ", "\n", "a"]), max_size=12).map("".join)))
def test_byte_ids_are_those_of_the_tokenizer(reference_bpe, text):
    ids = np.frombuffer(shared_bpe(BPE).ids(text), "<u4").tolist()
    assert ids == reference_bpe.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("space", [" ", "\n\u3000"])
@pytest.mark.parametrize("around", [("", ""), ("a ", "b"), ("it's\x1c", "\x1c."), ("x", " \n")])
def test_byte_ids_of_a_million_spaces_in_a_row(reference_bpe, space, around):
    text = (space * 1_100_000)[:1_100_000].join(around)
    ids = np.frombuffer(shared_bpe(BPE).ids(text), "<u4").tolist()
    assert ids == reference_bpe.encode(text, add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(st.text(" \n\t\x1c\x85\u2003ab1.'", max_size=40))
def test_byte_ids_around_runs_encoded_apart(reference_bpe, text):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(byte_bpe, "LONG_RUN", 2)
        patch.setattr(byte_bpe, "LONG_SPACE", re.compile(f"(?<!{byte_bpe.SPACE}){byte_bpe.SPACE}{{2,}}"))
        assert shared_bpe(BPE).encode(text) == reference_bpe.encode(text, add_special_tokens=False).ids


def test_packing_places_every_id_once(spark, reference_bpe):
    length = 64
    rows = best_fit.pack_documents(table(spark, ODD), BPE, length).collect()
    by_document, by_sequence = {}, {}
    for x in rows:
        by_document.setdefault(x.doc_id, []).append(x)
        by_sequence.setdefault(x.sequence_id, []).append(x)
    assert sorted(by_document) == list(range(len(ODD)))
    for i, pieces in by_document.items():
        ids = [*reference_bpe.encode(ODD[i] or "", add_special_tokens=False).ids, 2]
        pieces.sort(key=lambda x: x.piece)
        assert [x.piece for x in pieces] == list(range(len(pieces)))
        assert sum(x.length for x in pieces) == len(ids)
        assert len(pieces) == 1 or all(x.length == length for x in pieces[1:])
        for x in pieces:
            part = np.array(ids[x.start : x.start + x.length], "<u4")
            assert len(part) == x.length and zlib.crc32(part.tobytes()) == x.ids_crc32
    for pieces in by_sequence.values():
        at = 0
        for x in sorted(pieces, key=lambda x: x.offset):
            assert x.offset == at
            at += x.length
        assert at <= length


def test_packing_an_empty_table(spark):
    assert best_fit.pack_documents(table(spark, ODD).limit(0), BPE).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 19), max_size=60))
def test_sum_of_squares_keeps_to_the_capacity(sizes):
    sizes = np.array(sizes, np.int64)
    bins = best_fit.pack_by_squares(sizes, 20)
    if len(sizes):
        assert np.bincount(bins, sizes).max() <= 20
        assert set(bins.tolist()) == set(range(bins.max() + 1))


def test_sum_of_squares_nearly_fills_its_sequences():
    sizes = np.random.default_rng(3).integers(1, 1024, 20_000)
    best_fit_decreasing = len(token_matrices.fit_decreasing(sizes.tolist(), 1024))
    assert best_fit.pack_by_squares(sizes, 1024).max() + 1 <= 1.02 * best_fit_decreasing


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=40))
def test_fit_decreasing_takes_the_fullest_row_with_room(sizes):
    rooms, expected = [], []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fitting = [x for x in rooms if x >= sizes[i]]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else 20) - sizes[i])
    rows = token_matrices.fit_decreasing(sizes, 20)
    expected = sorted(20 - x for x in rooms)
    assert sorted(sum(sizes[i] for i in row) for row in rows) == expected
    assert sorted(i for row in rows for i in row) == list(range(len(sizes)))


def test_token_matrix_gives_back_every_document(spark, reference_bpe):
    rows = token_matrices.token_matrix_rows(table(spark, ODD), BPE, length=128).collect()
    assert len({x.row_id for x in rows}) == len(rows)
    ids, positions = token_matrices.read_matrix(rows)
    found, ends = {}, {}
    for line, places, row in zip(ids, positions, rows):
        assert len(line) == 128
        for document, start, last, a, b in zip(row.documents, row.starts, row.last, row.cu_seqlens, row.cu_seqlens[1:]):
            found.setdefault(document, {})[start] = line[a:b].tolist()
            if last:
                ends.setdefault(document, []).append(start + b - a)
            assert places[a:b].tolist() == list(range(b - a))
        assert set(line[row.cu_seqlens[-1] :].tolist()) <= {50256}
    for i, text in enumerate(ODD):
        whole = [x for _, part in sorted(found[i].items()) for x in part]
        assert whole == [*reference_bpe.encode(text or "", add_special_tokens=False).ids, 50256]
        assert ends[i] == [len(whole)]


def test_sampled_pieces_decode_to_the_text_and_repeat(spark):
    rows = table(spark, ODD)
    encoded = sampled_pieces.encode_sampled(rows, PIECES, sharpness=0.2, check=True)
    first, again = encoded.collect(), sampled_pieces.encode_sampled(rows.repartition(3), PIECES, sharpness=0.2).collect()
    assert all(x.exact for x in first)
    assert {x.doc_id: x.piece_ids for x in first} == {x.doc_id: x.piece_ids for x in again}
    decoded = sampled_pieces.decode_pieces(encoded, PIECES).collect()
    assert {x.doc_id: x.text for x in decoded} == {i: x or "" for i, x in enumerate(ODD)}


def test_sampling_follows_the_model():
    model = load_pieces(PIECES)
    sampler = sampled_pieces.PieceSampler(model, 0.5)
    word, n = "house", 20_000
    ids, starts = sampler.sample([word] * n, np.arange(n))
    seen: dict[tuple, int] = {}
    for a, b in zip(starts, starts[1:]):
        key = tuple(ids[a:b].tolist())
        seen[key] = seen.get(key, 0) + 1

    def ways(rest: str) -> list[tuple[tuple, float]]:
        if not rest:
            return [((), 0.0)]
        return [
            ((model.ids[rest[:k]], *more), model.scores[model.ids[rest[:k]]] + score)
            for k in range(1, len(rest) + 1) if rest[:k] in model.ids for more, score in ways(rest[k:])
        ]

    chances = {key: np.exp(0.5 * score) for key, score in ways("▁" + word)}
    total = sum(chances.values())
    assert set(seen) <= set(chances)
    for key, chance in chances.items():
        assert abs(seen.get(key, 0) / n - chance / total) < 0.02


@pytest.fixture(scope="module")
def unigram():
    """The same pieces and scores in the tokenizers library."""
    model = load_pieces(PIECES)
    vocabulary = [(x or f"<none{i}>", s if x else -1e9) for i, (x, s) in enumerate(zip(model.pieces, model.scores))]
    for byte in range(256):
        vocabulary[model.bytes_from + byte] = (f"<0x{byte:02X}>", -50.0)
    found = Tokenizer(models.Unigram(vocabulary, 0, True))
    found.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    return found


@settings(max_examples=200, deadline=None)
@given(st.one_of(TEXTS, st.text("thereand in", max_size=40)))
def test_piece_counts_are_those_of_the_tokenizer(unigram, text):
    count = piece_counts._counts(PIECES).of_text(text) if text else 0
    assert count == len(unigram.encode(text).ids)


def test_piece_counts_of_a_table(spark, unigram):
    rows = piece_counts.count_pieces(table(spark, ODD), PIECES).collect()
    assert {x.doc_id: x.n_pieces for x in rows} == {i: len(unigram.encode(x).ids) if x else 0 for i, x in enumerate(ODD)}
