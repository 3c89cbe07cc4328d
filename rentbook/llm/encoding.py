"""Token encoding and decoding with reuse of content-defined chunks.

Texts are cut at white space where a hash of the last bytes hits a fixed value, so
equal passages give equal chunks wherever they stand. A worker encodes a chunk once
and keeps its tokens for later documents and tasks. At every join the words on both
sides are encoded together; if that differs from their own tokens, the two chunks are
encoded again as one, until all joins agree.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rentbook.llm.texts import documents, text_slices

#: Tokenizer file in the folder that TOKENIZER_DIR names.
TOKENIZER_FILE = "word_bpe_49k.json"
#: One of this many gaps between words ends a chunk.
CHUNK_WORDS = 128
#: What a worker keeps at most before it starts anew: bytes of chunks, and words.
KEPT_BYTES = 24 << 20
KEPT_WORDS = 500_000
SPACES = b" \t\n\x0b\x0c\r"
_SPACE = np.zeros(256, bool)
_SPACE[list(SPACES)] = True


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def chunks(texts: list[bytes], mean_words: int = CHUNK_WORDS) -> list[list[bytes]]:
    """Cuts every text in front of white space where the hash of the eight bytes
    before it is a multiple of ``mean_words``."""
    data = np.frombuffer(b"".join(texts) + b"\0" * 8, np.uint8)
    space = _SPACE[data]
    gaps = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    gaps = gaps[gaps >= 8]
    before = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[gaps - 8]
    cuts = gaps[(before * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(mean_words) == 0]
    ends = np.cumsum([len(t) for t in texts])
    first = np.searchsorted(cuts, ends - [len(t) for t in texts], side="right").tolist()
    last = np.searchsorted(cuts, ends, side="left").tolist()
    out, start, cuts = [], 0, cuts.tolist()
    for text, a, b in zip(texts, first, last):
        at = [0, *(c - start for c in cuts[a:b]), len(text)]
        out.append([text[i:j] for i, j in zip(at, at[1:])])
        start += len(text)
    return out


class ChunkEncoder:
    """A tokenizer with the tokens of chunks and words that it has encoded before."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        a, b = self._encode([b"a", b"b"])
        #: White space only separates words, so words can be encoded one by one.
        self.by_word = all(x == a + b for x in self._encode([b"a b", b" a\n\tb "]))
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.tokens = pa.array([self.tokenizer.id_to_token(i) for i in range(size)])
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, np.ndarray] = {}
        self.kept_bytes = 0
        self.number: dict[bytes, int] = {}
        self.word_ids = np.zeros(0, np.int32)
        self.word_ends = np.zeros(1, np.int64)

    def _encode(self, texts: list[bytes]) -> list[list[int]]:
        found = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [e.ids for e in found]

    def _learn(self, words: list[bytes]) -> None:
        ids = self._encode(words)
        at = self.word_ends[-1]
        ends = np.cumsum([len(x) for x in ids], dtype=np.int64) + at
        self.word_ids = np.concatenate([self.word_ids[:at], np.fromiter(chain.from_iterable(ids), np.int32)])
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words))))
        self.word_ends = np.concatenate([self.word_ends, ends])

    def _encode_chunks(self, new: list[bytes]) -> list[np.ndarray]:
        if not self.by_word:
            return [np.array(ids, np.int32) for ids in self._encode(new)]
        words = [chunk.split() for chunk in new]
        self._learn(list(set().union(*words) - self.number.keys()))
        number, ends = self.number, self.word_ends
        at = np.array([number[w] for ws in words for w in ws], np.int64)
        counts = ends[at + 1] - ends[at]
        total = np.concatenate(([0], np.cumsum(counts)))
        ids = self.word_ids[np.repeat(ends[at] - total[:-1], counts) + np.arange(total[-1])]
        return np.split(ids, total[np.cumsum([len(ws) for ws in words])[:-1]]) if words else []

    def _tokens_of(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Tokens of chunks; those not seen before are encoded once."""
        new = list(dict.fromkeys(p for p in pieces if p not in self.known))
        self.known.update(zip(new, self._encode_chunks(new)))
        self.kept_bytes += sum(map(len, new))
        return [self.known[p] for p in pieces]

    def _disagree(self, joins: list[tuple[bytes, bytes]]) -> list[bool]:
        """Whether a join cuts a word, or the words on both sides encode otherwise
        together than apart."""
        ends = [(a, a.rstrip(SPACES)) for a, _ in joins]
        left = [b"".join(words.rsplit(None, 1)[-1:]) + a[len(words):] for a, words in ends]
        right = [b[:len(b) - len(b.lstrip(SPACES))] + b"".join(b.split(None, 1)[:1]) for _, b in joins]
        apart = self._encode(left + right)
        together = self._encode([a + b for a, b in zip(left, right)])
        inside = [not b[:1].isspace() for _, b in joins]
        return [cut or a + b != ab for cut, a, b, ab in zip(inside, apart, apart[len(joins):], together)]

    def join(self, texts: list[list[bytes]]) -> list[np.ndarray]:
        """Tokens of texts given in chunks, equal to those of each whole text."""
        texts = [list(t) for t in texts]
        open_ = range(len(texts))
        while open_:
            joins = [(t, i) for t in open_ for i in range(1, len(texts[t]))]
            wrong = self._disagree([(texts[t][i - 1], texts[t][i]) for t, i in joins]) if joins else []
            again = [j for j, bad in zip(joins, wrong) if bad]
            for t, i in reversed(again):
                texts[t][i - 1:i + 1] = [texts[t][i - 1] + texts[t][i]]
            open_ = sorted({t for t, _ in again})
        found = iter(self._tokens_of([p for t in texts for p in t]))
        return [np.concatenate([next(found) for _ in t]) for t in texts]

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        if self.kept_bytes > KEPT_BYTES:
            self.known, self.kept_bytes = {}, 0
        if len(self.number) > KEPT_WORDS:
            self.forget()
        return self.join(chunks(texts))

    def decode(self, tokens: pa.ListArray) -> pa.Array:
        if self.tokenizer.decoder is not None:
            return pa.array(self.tokenizer.decode_batch(tokens.to_pylist(), skip_special_tokens=False))
        words = pa.ListArray.from_arrays(tokens.offsets, self.tokens.take(tokens.values))
        return pc.binary_join(words, " ")


_encoders: dict[int, ChunkEncoder] = {}


def _encoder(definition: str) -> ChunkEncoder:
    """The worker's encoder, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    if hash(definition) not in _encoders:
        _encoders.clear()
        _encoders[hash(definition)] = ChunkEncoder(definition)
    return _encoders[hash(definition)]


def encoded(docs: DataFrame, tokenizer: str | None = None, decoded: bool = False) -> DataFrame:
    """``docs`` with a struct column ``encoding``: ``tokens``, the ids of the whole
    ``text`` without added special tokens, and, if asked for, ``decoded``, these
    tokens turned back into text. ``tokenizer`` is a file that only the driver reads.

    A null text counts as empty; what a tokenizer gives for an empty text is kept."""
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf("struct<tokens:array<int>" + ",decoded:string" * decoded + ">")
    def encoding(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(definition.value)
        for batch in texts:
            parts = []
            for run in text_slices(batch):
                ids = encoder.encode(run)
                tokens = pa.ListArray.from_arrays(
                    np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32), np.concatenate(ids))
                fields = [tokens, encoder.decode(tokens)] if decoded else [tokens]
                parts.append(pa.StructArray.from_arrays(fields, ["tokens", "decoded"][:len(fields)]))
            yield pa.concat_arrays(parts)

    return docs.withColumn("encoding", encoding("text"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and digest of the decoded text."""
    found = encoded(documents(spark, base_dir, "doc_id", "text"), decoded=True)
    ids = F.concat_ws(" ", F.col("encoding.tokens").cast("array<string>"))
    return found.select("doc_id", F.size("encoding.tokens").cast("long").alias("n_tokens"),
                        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("encoding.decoded").cast("binary"), 256).alias("decoded_sha256"))
