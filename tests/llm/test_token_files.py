import math
from itertools import accumulate
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cuvee.llm import tokenizing
from cuvee.llm.elias_fano import EliasFano
from cuvee.llm.storage import open_file, whole_file
from cuvee.llm.token_files import TokenFile, read_tokens, write_tokens
from cuvee.llm.tokenizing import Encoder, default_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"aZé漢9٣ \n\t\r.,!?'|#\x1c\x85\u00a0\u1680\u180e\u2003\u2028\u3000\u0301×ªя🙂",
    *("'s", "'ll", "  ", " word", "<|endoftext|>"),
]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Path(default_tokenizer()).read_text())


def encode_texts(encoder, texts):
    parts = encoder.encode(pa.array(texts, pa.string()))
    return [ids for part in parts for ids in part.to_pylist()]


@given(
    st.lists(
        st.integers(-(2**63), 2**63 - 1) | st.integers(0, 50), max_size=700
    ).map(sorted)
)
def test_elias_fano_returns_every_value(values):
    stored = EliasFano.from_bytes(EliasFano.of(values).to_bytes())
    assert stored.select(np.arange(len(values))[::-1]).tolist() == values[::-1]


def test_elias_fano_is_near_the_minimal_size():
    offsets = np.random.default_rng(0).integers(1, 2000, 20_000).cumsum()
    sequence = EliasFano.of(offsets)
    assert (
        8 * len(sequence.to_bytes()) / len(offsets)
        < math.log2(offsets[-1] / len(offsets)) + 2.5
    )
    assert (sequence.select(np.arange(len(offsets))) == offsets).all()


def test_elias_fano_refuses_disorder_and_ranks_beyond_its_end():
    with pytest.raises(ValueError):
        EliasFano.of([2, 1])
    with pytest.raises(IndexError):
        EliasFano.of([1, 2]).select([2])


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
        | st.text()
    )
)
def test_encoding_by_pieces_changes_no_id(encoder, encode, texts):
    assert encode_texts(encoder, texts) == list(map(encode, texts))


def test_ids_stay_right_when_the_memory_overflows(encoder, encode):
    texts = [generate_text(seed % 7, 60) for seed in range(30)]
    with mock.patch.multiple(tokenizing, _MAX_REMEMBERED=100, _TEXT_BYTES_AT_ONCE=500):
        assert encode_texts(encoder, texts) == list(map(encode, texts))


def test_other_tokenizers_get_whole_texts():
    path = Path(default_tokenizer()).with_name("word_bpe_49k.json")
    other = Encoder(path.read_text())
    text = EDGE_CASE_TEXTS[5]
    expected = Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    assert not other.may_cut
    assert encode_texts(other, [text, None]) == [expected, []]


def test_documents_come_back_in_id_order(spark, tmp_path, encode):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 40) for seed in range(60))]
    rows = [(7 * place - 100, text) for place, text in enumerate(texts)]
    rows += [
        (2**62, "a"),
        (2**62, "a"),
        (2**62, "b " + generate_text(0, 800_000)),
        (None, "no id"),
    ]
    path = str(tmp_path / "with space")
    docs = with_conflicting_columns(
        create_documents_df(spark, rows[::-1]), "ids", "start", "n_tokens", "file"
    )
    write_tokens(docs, path, ids_per_file=2)

    ids = [encode(text) + [0] for _, text in rows]
    stored = read_tokens(spark, path).toArrow().sort_by("start").to_pydict()
    assert stored["doc_id"] == [doc_id for doc_id, _ in rows]
    assert stored["start"] == [0, *accumulate(map(len, ids))][:-1]
    assert stored["n_tokens"] == list(map(len, ids))
    assert stored["ids"] == ids
    assert any(Path(path).glob("*-000001.tokens"))


def test_a_file_gives_any_document_directly_and_widens_for_large_ids(
    spark, tmp_path, encode
):
    texts = [generate_text(seed, seed % 30) for seed in range(5000)]
    write_tokens(
        create_documents_df(spark, enumerate(texts)), str(tmp_path), end_id=70_000
    )
    with open_file(min(tmp_path.glob("*.tokens")).as_uri()) as file:
        stored = TokenFile(file)
        for place in (0, 17, len(stored) - 1):
            assert stored[place].tolist() == encode(texts[place]) + [70_000]
    packed = (
        read_tokens(spark, str(tmp_path), packed=True)
        .where("doc_id = 4999")
        .first()
        .ids
    )
    assert np.frombuffer(packed, "<u4").tolist() == encode(texts[-1]) + [70_000]


def test_an_empty_table_reads_back_empty(spark, tmp_path):
    write_tokens(create_documents_df(spark, []), str(tmp_path))
    assert read_tokens(spark, str(tmp_path)).count() == 0


def test_an_interrupted_write_leaves_no_visible_file(tmp_path):
    target = tmp_path / "part.tokens"
    with pytest.raises(ZeroDivisionError), whole_file(target.as_uri()) as stream:
        stream.write(b"half")
        raise ZeroDivisionError
    assert not target.exists()
    with pytest.raises(ValueError):
        TokenFile(pa.BufferReader(b"half"))
