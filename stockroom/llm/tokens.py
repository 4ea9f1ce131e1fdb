"""Token ids of a corpus in compressed shards that allow random access.

Texts are ordered by ``doc_id``, encoded, ended with a fixed id and stored as
blocks of whole documents. A block is a row of a Parquet table: the Re-Pair
grammar of its ids as packed integers, the ids and lengths of its documents,
and where it starts in its shard.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from stockroom.llm.repair import Grammar, compress
from stockroom.llm.text import read_corpus
from stockroom.session import job_dir

#: The vocabulary file that jobs use unless told otherwise, below $TOKENIZER_DIR.
VOCABULARY = "byte_bpe_50k.json"
#: Ends each document.
END = 0
#: Ids in a block, about; a longer document has a block of its own.
BLOCK_IDS = 1 << 20
_CACHED_WORDS = 150_000
_ODD_SPACE = re.compile(r" (?:\s|\Z)")
#: Letters that every Unicode version in use agrees on, and the marks and line
#: ends behind them, perhaps with a second such word.
_LETTERS = "[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u02af\u0400-\u0481]+"
_MARKS = r"[!-&(-/:-@\[-`{-~]*"  # all of ASCII but the apostrophe, which can start a piece
_PLAIN = re.compile(rf"({_LETTERS})({_MARKS})(?:(\n\n?)({_LETTERS})({_MARKS}))?\Z")
#: The character that byte-level vocabularies write for each byte: printable
#: Latin-1 characters stand for themselves, the others for 256 and up in turn.
_SHOWN = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
BYTE_CHARS = {b: b for b in _SHOWN} | {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_SHOWN)))}


class Encoder:
    """Byte-level BPE through the tokenizers library, each different word once.

    The vocabulary's splitting rule always starts a new piece at a single
    space, so a text is encoded word by word, with the space kept in front of
    its word. Texts with other uses of the space are encoded as they are.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.size = self.tokenizer.get_vocab_size()
        self._clear()

    def _clear(self) -> None:
        self.words: dict[str, int] = {}
        self.parts: dict[str, array] = {}
        self.ids, self.ends = array("i"), array("q", [0])

    def _plain(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _piece(self, piece: str) -> array:
        """Ids of a text that the splitting rule leaves whole, straight from the model."""
        ids = self.parts.get(piece)
        if ids is None:
            shown = piece.encode().decode("latin-1").translate(BYTE_CHARS)
            ids = self.parts[piece] = array("i", [t.id for t in self.model.tokenize(shown)])
        return ids

    def _learn(self, words: Iterable[str]) -> None:
        """Encode words that follow a space. Letters, marks and line ends are separate
        pieces, so words that differ in the marks share the letters' ids."""
        for word in words:
            if plain := _PLAIN.match(word):
                letters, marks, lines, more, more_marks = plain.groups()
                self.ids += self._piece(" " + letters)
                if marks:
                    self.ids += self._piece(marks)
                if lines:
                    for line_end in lines:
                        self.ids += self._piece(line_end)
                    self.ids += self._piece(more)
                    if more_marks:
                        self.ids += self._piece(more_marks)
            else:
                self.ids.extend(self._plain(" " + word))
            self.words[word] = len(self.ends) - 1
            self.ends.append(len(self.ids))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each whole text; none for null and empty texts."""
        if len(self.words) > _CACHED_WORDS:
            self._clear()
        split = [None if not t or _ODD_SPACE.search(t) else t.split(" ") for t in texts]
        new: set[str] = set()
        for words in split:
            if words:
                new.update(words[1:])
        self._learn(new.difference(self.words))
        ids, ends = np.array(self.ids, np.int32), np.array(self.ends)
        out = []
        for text, words in zip(texts, split):
            if words is None:
                out.append(np.array(self._plain(text) if text else [], np.int32))
                continue
            at = np.fromiter(map(self.words.__getitem__, words[1:]), np.int64, len(words) - 1)
            sizes = ends[at + 1] - ends[at]
            shift = np.repeat(ends[at] - (np.cumsum(sizes) - sizes), sizes)
            out.append(np.concatenate([np.array(self._plain(words[0]), np.int32),
                                       ids[shift + np.arange(len(shift))]]))
        return out


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """This process's encoder for a vocabulary file; later tasks reuse what it has seen."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def _pack(values: np.ndarray) -> bytes:
    """16-bit little-endian integers where all fit, else 32-bit ones; the first byte says which."""
    small = not len(values) or int(values.max()) < 1 << 16
    return (b"\2" if small else b"\4") + values.astype("<u2" if small else "<u4").tobytes()


def _unpack(raw: bytes) -> np.ndarray:
    return np.frombuffer(raw, "<u2" if raw[:1] == b"\2" else "<u4", offset=1).astype(np.int32)


def write_tokens(docs: DataFrame, path: str, vocabulary: str) -> None:
    """Encode the texts of ``docs`` and write them to the new folder ``path``.

    Documents are stored in ascending order of ``doc_id``, null first; rows with
    one id are ordered by a hash of their text. A null text is stored as an
    empty one. An empty table gives an empty store.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, shard, offset = encoder(vocabulary), TaskContext.get().partitionId(), 0
        names: list = []
        parts: list[np.ndarray] = []
        size = 0

        def block() -> pd.DataFrame:
            grammar = compress(np.concatenate(parts), own.size)
            return pd.DataFrame({
                "shard": [shard], "offset": [offset], "doc_ids": [names], "sizes": [[len(p) for p in parts]],
                "base": [own.size], "rules": [_pack(grammar.rules.ravel())],
                "lengths": [_pack(grammar.lengths)], "sequence": [_pack(grammar.sequence)]})

        for batch in batches:
            for at in range(0, len(batch), 256):
                some = batch.iloc[at: at + 256]
                for name, ids in zip(some["doc_id"].astype(object).where(some["doc_id"].notna(), None), own.encode(list(some["text"]))):
                    names.append(name)
                    parts.append(np.append(ids, np.int32(END)))
                    size += len(parts[-1])
                    if size >= BLOCK_IDS:
                        yield block()
                        offset, names, parts, size = offset + size, [], [], 0
        if parts:
            yield block()

    (docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text"))
     .sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInPandas(encode, f"shard int, offset long, doc_ids array<{id_type}>, sizes array<long>, base int, "
                          "rules binary, lengths binary, sequence binary")
     .write.parquet(path))


def _decoded(spark: SparkSession, path: str, columns: str, of: Callable[[np.ndarray, np.ndarray], dict]) -> DataFrame:
    """``(doc_id, start)`` of a store and the ``columns`` that ``of`` makes from a block's ids and its documents' ends."""
    stored = spark.read.parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (stored.groupBy("shard").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size"))
              .select(F.col("shard"), F.coalesce(F.sum("size").over(before), F.lit(0)).alias("shard_start")))
    id_type = stored.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples(index=False):
                grammar = Grammar(r.base, _unpack(r.rules).reshape(-1, 2), _unpack(r.lengths).astype(np.int64), _unpack(r.sequence))
                ends = np.cumsum(r.sizes)
                yield pd.DataFrame({"doc_id": pd.Series(r.doc_ids, dtype=object), "start": r.shard_start + r.offset + ends - r.sizes}
                                   | of(grammar.expand(), ends))

    return stored.join(F.broadcast(shards), "shard").mapInPandas(decode, f"doc_id {id_type}, start long, {columns}")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` from a store; ``start`` counts the ids of all documents before."""
    return _decoded(spark, path, "ids array<int>", lambda ids, ends: {"ids": np.split(ids, ends[:-1])})


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_tokens`, with the ids' number and checksum (little-endian, 32 bits each) in their place.

    Both are taken where the ids are decoded, so the ids themselves never leave that task's Python worker.
    """

    def summary(ids: np.ndarray, ends: np.ndarray) -> dict:
        return {"n_tokens": np.diff(ends, prepend=0),
                "ids_crc32": [zlib.crc32(one.tobytes()) for one in np.split(ids.astype("<u4"), ends[:-1])]}

    return _decoded(spark, path, "n_tokens long, ids_crc32 long", summary)


def tokenize(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Store ``docs`` as token ids in a new folder among the session's job folders,
    and return the index read back from it."""
    path = job_dir(docs.sparkSession, "token-store")
    write_tokens(docs, path, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return token_index(docs.sparkSession, path)


def corpus_tokens(spark: SparkSession, base: str, vocabulary: str | None = None) -> DataFrame:
    """Where each document's token ids stand, how many they are, and their checksum."""
    return tokenize(read_corpus(spark, base), vocabulary)
