"""Token ids against the tokenizer library, and packing as an exact round trip."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from altcredit.llm import best_fit_packing, harmonic_packing
from altcredit.llm.tokens import Encoder, read_tokenizer

TEXTS = ["", None, " ", "a", " a ", "  a  b", "a\n \n b\n", "it's", "x<|endoftext|> y", "日本 語", "a\t \tb", "   b", "word " * 3000, "é" * 5000]


@pytest.fixture(scope="module")
def expected_ids():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    library = Tokenizer.from_str(read_tokenizer())
    return lambda text: library.encode(text or "", add_special_tokens=False).ids


def test_encoder_gives_the_librarys_ids(expected_ids):
    rng = random.Random(2)
    parts = ["a", " ", "\n", "b.", "'s", "1", "é", "\t", " ", "<|endoftext|>", "Word"]
    texts = TEXTS + ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    ids, bounds = Encoder(read_tokenizer()).encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[bounds[i] : bounds[i + 1]].tolist() == expected_ids(text), repr(text)


def test_packing_by_class_keeps_every_id_once_without_padding(table, expected_ids):
    rows = [(i, text) for i, text in enumerate(TEXTS)] + [(50 + i, "some words here " * i) for i in range(40)]
    pieces = harmonic_packing.pack_by_class(table(rows)).toPandas()
    for doc_id, text in rows:
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == expected_ids(text) + [1]
        assert set(own.doc_tokens) == {len(expected_ids(text)) + 1}
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]]
        total = int(sequence.length.sum())
        assert total <= 2048 and total & (total - 1) == 0


def test_documents_that_fit_stay_whole(spark, tmp_path, expected_ids):
    draw = random.Random(9)
    rows = [(i, "word " * int(draw.paretovariate(0.7) * 40 % 6000)) for i in range(4000)]
    spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = harmonic_packing.packed_documents(spark, str(tmp_path)).toPandas()
    fit = pieces[pieces.doc_tokens <= 2048]
    assert (fit.groupby("doc_id").size() == 1).mean() > 0.9
    filled = pieces.groupby("sequence_id").length.sum()
    assert (filled < 2048).sum() <= 11
    for piece in pieces.sample(100, random_state=1).itertuples():
        ids = (expected_ids(dict(rows)[piece.doc_id]) + [1])[piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())


def test_best_fit_rows_hold_every_id_once(table, expected_ids):
    rows = [(i, text) for i, text in enumerate(TEXTS)] + [(50 + i, "some words here " * i * 7) for i in range(60)]
    packed = best_fit_packing.pack_best_fit(table(rows)).collect()
    found: dict = {}
    for row in packed:
        ids, positions, start = np.frombuffer(row.ids, "<u2"), np.frombuffer(row.positions, "<u2"), 0
        assert len(ids) == len(positions) == 2048
        for end, doc_id, at in zip(row.segment_ends, row.doc_ids, row.starts):
            found.setdefault(doc_id, {})[at] = ids[start:end].tolist()
            assert positions[start:end].tolist() == list(range(end - start))
            start = end
        assert (ids[start:] == best_fit_packing.END_ID).all()
    for doc_id, text in rows:
        assert sum((found[doc_id][k] for k in sorted(found[doc_id])), []) == expected_ids(text) + [best_fit_packing.END_ID]


def test_best_fit_takes_the_fullest_row_that_fits():
    rng = np.random.default_rng(4)
    for _ in range(30):
        lengths, room, rows = rng.integers(1, 65, 80), [], []
        for length in sorted(lengths.tolist(), reverse=True):
            fits = [i for i, r in enumerate(room) if r >= length]
            best = min(fits, key=lambda i: room[i]) if fits else len(room)
            if not fits:
                room.append(64)
            room[best] -= length
        row_of = best_fit_packing.best_fit(lengths, 64)
        rows = np.bincount(row_of, lengths)
        assert sorted(64 - rows) == sorted(room)


def test_packing_odd_tables(table, expected_ids):
    for pack in (harmonic_packing.pack_by_class, best_fit_packing.pack_best_fit):
        assert pack(table([])).count() == 0
    pieces = harmonic_packing.pack_by_class(table([(None, "x"), (None, None)])).collect()
    assert [p.doc_id for p in pieces] == [None, None]
