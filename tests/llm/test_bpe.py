"""BPE ids and decoded texts against the tokenizer itself."""

import os
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from salesmart.llm import bpe

TEXTS = [
    None, "", " ", "a", "  lead", "x  \n\n y ", "it's don't 'S", "<|endoftext|> a<|endoftext|>b. < |endoftext|>", "é é ́x ﬁ ΟΔΟΣ",
    "a b c\x1cd\u0085e​f", "日本語 テキスト 🙂👩‍👩‍👧 x", "1234 5.6e7 --- ''' 's 're ab's, (x). [y]!", "\x01 a\x01b", "a" * 5000, "word, " * 60_000,
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_and_texts_equal_those_of_the_tokenizer(spark, data_root, name):
    path = f"{os.environ['TOKENIZER_DIR']}/{name}"
    plain = Tokenizer.from_file(path)
    texts = TEXTS + [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()]
    frame = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    rows = bpe.encode(frame, path).collect()
    got = {r.doc_id: r.ids for r in rows}
    digests = {r.doc_id: r.decoded_sha256 for r in rows}
    codec = bpe.Codec(path)
    for i, text in enumerate(texts):
        expected = plain.encode(text or "", add_special_tokens=False).ids
        assert got[i] == expected
        assert digests[i] == sha256(plain.decode(expected, skip_special_tokens=False).encode()).hexdigest()
        assert codec.decode(np.array(expected, "<u4").tobytes()) == plain.decode(expected, skip_special_tokens=False)
    assert bpe.round_trip(frame.limit(0), path).collect() == []


def test_joins_that_disagree_are_encoded_again(monkeypatch):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    # Cuts inside of words and of white space, where chunks encoded apart give other tokens.
    monkeypatch.setattr(bpe, "cut_points", lambda data: [*range(5, len(data), 5), len(data)])
    text = "Reading comprehension   requires\n\n\nconsiderable concentration, wouldn't it?"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(bpe.Codec(path).encode(text.encode()), "<u4").tolist() == expected


def test_shared_passages_are_cut_at_the_same_places():
    passage = " ".join(f"word{i * i}" for i in range(2000)).encode()
    one, two = (start + passage for start in (b"first text ", b"a rather different start "))
    chunks = [{text[a:b] for a, b in zip([0, *cuts], cuts)} for text in (one, two) for cuts in [bpe.cut_points(text)]]
    assert len(chunks[0] & chunks[1]) >= len(chunks[0]) - 1 > 5
