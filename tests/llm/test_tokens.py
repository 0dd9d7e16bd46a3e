"""BPE and token counts against the tokenizers library, on made-up and stored texts."""

import os
import random

import pytest
from tokenizers import Tokenizer

from shoplens.llm.bpe import bpe_decode, bpe_encode, load_encoder, tokenizer_path
from shoplens.llm.token_counts import count_tokens

ODD = [
    None, "", " ", "a", "\n\n x", "a  \n b", "it's 'LL we've", "<|endoftext|>", "x<|endoftext|> y<|endoftext|>",
    "a" * 3000, " " * 500, "=-" * 300, "é\u00a0ñ\u3000日本語🙂", "a\x1cb\x85c", "same", "same",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(None))


def test_every_letter_encodes_as_the_library_does(library):
    texts = [f"a{chr(c)}b {chr(c)}{chr(c)} 1{chr(c)}" for c in range(0x3000)]
    ids, offsets = load_encoder(tokenizer_path(None)).encode(texts)
    for k, found in enumerate(library.encode_batch(texts, add_special_tokens=False)):
        assert ids[offsets[k] : offsets[k + 1]].tolist() == found.ids


def test_random_texts_encode_as_the_library_does(library):
    rng = random.Random(5)
    texts = ["".join(rng.choice("ab cdeé'sñ0 1.\n日") for _ in range(rng.randrange(150))) for _ in range(500)]
    ids, offsets = load_encoder(tokenizer_path(None)).encode(texts)
    for k, found in enumerate(library.encode_batch(texts, add_special_tokens=False)):
        assert ids[offsets[k] : offsets[k + 1]].tolist() == found.ids


def test_round_trip_and_counts_of_odd_rows(spark, library):
    rows = [(k, text, "taken") for k, text in enumerate(ODD)]
    df = spark.createDataFrame(rows, "id int, text string, N_TOKENS string")
    back = {r.id: r for r in bpe_decode(bpe_encode(df)).collect()}
    counts = {r.id: r.n_tokens for r in count_tokens(df).collect()}
    for k, text in enumerate(ODD):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert back[k].token_ids == want
        assert back[k].decoded == (text or "")
        assert counts[k] == len(want)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "id int, text string")
    assert bpe_decode(bpe_encode(empty)).count() == 0
    assert count_tokens(empty).count() == 0


def test_stored_documents(spark, data_root, library):
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet")).select("doc_id", "text")
    for row in count_tokens(docs).collect():
        assert row.n_tokens == len(library.encode(row.text or "", add_special_tokens=False).ids)
