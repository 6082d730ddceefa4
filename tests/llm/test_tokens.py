import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskframe.llm.packing import pack_corpus, pack_documents, piece_lengths
from riskframe.llm.token_files import (
    canonical_codes, code_lengths, decode_ids, encode_ids, read_token_files, token_file_round_trip, write_token_files,
)
from riskframe.llm.tokens import word_ids

# Made up for the test: odd white space, marks, special-token text and joined signs.
ODD = ["", None, "a", "It's  the\tEND.\n\nOK!!", "É é ÀÉ, naïve—x", "x y z \x1c1", "<|endoftext|> <|ENDOFTEXT|>,", "don't, stop... a.b,c", "漢字 かな 😀😀 ΣΑΣ", "token " * 9000]


def plain(vocabulary, texts):
    found = Tokenizer.from_file(vocabulary).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [np.array([*e.ids, 2], "<u4").tobytes() for e in found]


def test_word_ids_equal_whole_text_ids(spark, vocabulary, small_dir):
    texts = ODD + [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    assert [word_ids(vocabulary).encode(t) + b"\2\0\0\0" for t in texts] == plain(vocabulary, texts)


def test_every_character_inside_a_word(vocabulary):
    texts = ["İstanbul"] + [f"x{chr(c)}y" for c in range(1, 0x30000) if not 0xD800 <= c < 0xE000]
    own = word_ids(vocabulary)
    different = [t for t, ids in zip(texts, plain(vocabulary, texts)) if own.encode(t) + b"\2\0\0\0" != ids]
    assert different == []


def test_piece_lengths():
    assert piece_lengths(1) == [1] and piece_lengths(4095)[0] == 2048
    for n in (1, 2, 3, 4096, 4097, 10000):
        assert sum(piece_lengths(n)) == n and all(x & x - 1 == 0 and x <= 4096 for x in piece_lengths(n))


def test_pack_documents_covers_each_id_once(vocabulary, docs_of):
    rows = [*enumerate(ODD), (2, "a"), (None, "b")]
    pieces = pack_documents(docs_of(*rows), vocabulary).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    for i, whole in enumerate(plain(vocabulary, ODD)):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: (p.start, p.sequence_id))
        copies = 2 if i == 2 else 1
        assert b"".join(bytes(p.ids) for p in own[::copies]) == whole
        assert all(p.length * 4 == len(p.ids) and p.doc_tokens * 4 == len(whole) for p in own)
    assert pack_documents(docs_of(), vocabulary).count() == 0
    with pytest.raises(ValueError):
        pack_documents(docs_of(), vocabulary, 1000)


def test_code_lengths_are_limited_and_complete():
    counts = np.array([2**k for k in range(30)] + [0])
    lengths = code_lengths(counts, 8)
    assert lengths.max() == 8 and lengths[-1] == 0 and (2.0 ** -lengths[lengths > 0]).sum() == 1
    assert code_lengths(np.array([5, 1, 1, 2])).tolist() == [1, 3, 3, 2]
    assert canonical_codes(np.array([1, 3, 3, 2])).tolist() == [0, 6, 7, 2]


@pytest.mark.parametrize("n", [1, 255, 256, 257, 5000])
def test_ids_survive_coding(n):
    ids = np.random.default_rng(n).zipf(1.3, n) % 3000
    lengths = code_lengths(np.bincount(ids, minlength=3000))
    codes = canonical_codes(lengths)
    assert (decode_ids(n, *encode_ids(ids, lengths, codes), lengths, codes) == ids).all()


def test_token_files_round_trip(spark, vocabulary, docs_of, scratch):
    rows = [(5 - i, t) for i, t in enumerate(ODD)] + [(5, ""), (None, "b")]
    write_token_files(docs_of(*rows), f"{scratch}/t", vocabulary)
    found = sorted(read_token_files(spark, f"{scratch}/t").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, *range(-4, 5), 5, 5]
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found[:-1])]).tolist()
    assert sorted((bytes(r.ids) for r in found)) == sorted(plain(vocabulary, [t for _, t in rows]))
    write_token_files(docs_of(), f"{scratch}/empty", vocabulary)
    assert read_token_files(spark, f"{scratch}/empty").count() == 0


def test_jobs_cover_the_whole_table(spark, vocabulary, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    whole = dict(zip(texts, plain(vocabulary, texts.values())))
    assert {r.doc_id: r.ids_crc32 for r in token_file_round_trip(spark, small_dir).collect()} == {i: zlib.crc32(x) for i, x in whole.items()}
    for r in pack_corpus(spark, small_dir).collect():
        assert r.ids_crc32 == zlib.crc32(whole[r.doc_id][4 * r.start : 4 * (r.start + r.length)]) and r.offset == 0
