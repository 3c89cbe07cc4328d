"""Chunk-wise encoding equals the tokenizer's own on whole texts."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from rentbook.llm import encoding

FOLDER = os.environ["TOKENIZER_DIR"]


def made_up_texts():
    rng = random.Random(4)
    words = ["The", "bridge", "Über", "it's", "a<|endoftext|>b", "é", "́x", "1234", "!!?", "日本語の文", "\xa0", "\x1c", "İΣΣ"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", "\n", "  ", "\t", "", " \xa0"]) for _ in range(n))
             for n in (1, 5, 80, 3000)]
    return [None, "", " \n ", "\xa0", "x" * 20000, "no end " * 4000, *texts, *texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_tokens_equal_those_of_whole_texts(spark, name):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, name))
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, tokens int")
    for r in encoding.encoded(docs, os.path.join(FOLDER, name), decoded=True).collect():
        ids = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.encoding.tokens == ids
        assert r.encoding.decoded == tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_bad_joins_are_encoded_again(name):
    with open(os.path.join(FOLDER, name), encoding="utf-8") as f:
        encoder = encoding.ChunkEncoder(f.read())
    text = "several unbreakable words stand here, cut anywhere"
    whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    for size in (1, 3, 7, 20):
        pieces = [text[i:i + size].encode() for i in range(0, len(text), size)]
        assert encoder.join([pieces])[0].tolist() == whole


def test_chunks_follow_content():
    passage = b" ".join(hashlib.md5(b"%d" % i).hexdigest().encode() for i in range(2000))
    a, b = encoding.chunks([b"one start " + passage, b"quite another one " + passage])
    assert b"".join(a) == b"one start " + passage and len(a) > 5
    assert a[1:] == b[1:]


def test_query_digests(spark, sf0001):
    r = encoding.document_tokens(spark, sf0001).orderBy("doc_id").first()
    text = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).orderBy("doc_id").first().text
    tokenizer = Tokenizer.from_file(encoding.default_tokenizer())
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    digests = [hashlib.sha256(s.encode()).hexdigest() for s in (" ".join(map(str, ids)), tokenizer.decode(ids, skip_special_tokens=False))]
    assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), *digests)
