"""Numbers of tokens without tokenizing: a counting transducer read over the bytes.

A byte-level BPE vocabulary is compiled to a deterministic transducer. Reading a
byte of a piece (the splitting rule's unit, such as a word with its space) leads
to another state and changes the number of tokens by the transition's count,
which can be negative where a longer token takes the place of several. The sum
over a piece is its number of tokens, and no token is ever built.

A state lists what later bytes can still depend on: for each place where an
unfinished token may start, how far that token's bytes have got in the
vocabulary, which token ends there, and how many tokens fewer there were. BPE
gives exactly the sequence in which each two neighbours stay apart when encoded
together, so one token at most can end a given prefix. States and transitions
are added when a text first needs them.

A batch of texts is read as many chunks at once, one byte of each per step. A
chunk is a piece, which always starts in the same state, or a part of a very
long one. What a part does depends on the state it is entered in. Each part has
a map from entering states to the state it ends in and its count; these maps
are composed from left to right, and those that lack a state are extended, all
of them together. Sums over the chunks give each text's number.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockroom.llm.text import read_corpus
from stockroom.llm.tokens import BYTE_CHARS, VOCABULARY

#: Longest document, in tokens, that a training sequence takes whole.
LIMIT = 512
#: Characters read at once; longer texts are cut before a word.
_BATCH_CHARS = 1 << 21
#: Bytes of a part of a long piece.
_PART = 64
#: States kept by a worker before it starts afresh.
_MOST_STATES = 300_000
_SPACE, _LETTER, _DIGIT, _OTHER, _UNKNOWN = range(5)
_WORD_START = re.compile(r"(?<=\S) ")
#: Endings that the splitting rule keeps apart from the word before.
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


class TokenCounter:
    """The transducer of one vocabulary file with byte-level BPE (``tokenizers`` JSON)."""

    def __init__(self, path: str, part: int = _PART):
        tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        split = settings["pre_tokenizer"] or {}
        model = settings["model"]
        if (model["type"], split.get("type"), split.get("use_regex", True), split.get("add_prefix_space"),
                settings["normalizer"]) != ("BPE", "ByteLevel", True, False, None) or model.get("dropout"):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        added = settings["added_tokens"]
        if any(a["lstrip"] or a["rstrip"] or a["single_word"] for a in added):
            raise ValueError(f"{path} has added tokens that take in the text around them")
        names = sorted((re.escape(a["content"]) for a in added), key=len, reverse=True)
        self.added = re.compile("|".join(names)) if names else None
        self.model, self.splitter, self.part = tokenizer.model, tokenizer.pre_tokenizer, part
        self._grow_trie(model["vocab"])
        self.kinds = np.full(0x110000, _UNKNOWN, np.uint8)
        self._clear()

    def _grow_trie(self, vocabulary: dict[str, int]) -> None:
        byte_of = {shown: byte for byte, shown in BYTE_CHARS.items()}
        self.names = {i: name for name, i in vocabulary.items()}
        self.child: dict[int, int] = {}
        self.token: dict[int, int] = {}
        for name, i in vocabulary.items():
            node = 0
            for shown in name:
                node = self.child.setdefault(node << 8 | byte_of[ord(shown)], len(self.child) + 1)
            self.token[node] = i
        self.inner = {key >> 8 for key in self.child}
        if any(self.child.get(byte) not in self.token for byte in range(256)):
            raise ValueError("the vocabulary lacks single bytes")

    def _clear(self) -> None:
        """Only the starting state, in which a token may start and nothing is before it."""
        self.states: list[tuple] = [((0, -1, 0),)]
        self.numbers = {self.states[0]: 0}
        self.pairs: dict[tuple[int, int], bool] = {}
        self._room(1 << 16)

    def _room(self, slots: int) -> None:
        """Transitions by ``state << 8 | byte``, in open addressing."""
        self.bits = slots.bit_length() - 1
        self.keys = np.full(slots, -1, np.int64)
        self.targets = np.zeros(slots, np.int64)
        self.counts = np.zeros(slots, np.int64)
        self.used = 0

    def _apart(self, first: int, second: int) -> bool:
        """Whether the two tokens stay as they are when encoded together."""
        if first < 0:
            return True
        known = self.pairs.get((first, second))
        if known is None:
            both = self.model.tokenize(self.names[first] + self.names[second])
            known = self.pairs[first, second] = [t.id for t in both] == [first, second]
        return known

    def _transition(self, state: int, byte: int) -> tuple[int, int]:
        """The next state and the change in the number of tokens."""
        grown = [(self.child[node << 8 | byte], last, fewer) for node, last, fewer in self.states[state]
                 if node << 8 | byte in self.child]
        token, count = next((self.token[node], fewer + 1) for node, last, fewer in grown
                            if node in self.token and self._apart(last, self.token[node]))
        signature = (*((node, last, fewer - count) for node, last, fewer in grown if node in self.inner),
                     (0, token, 0))
        number = self.numbers.setdefault(signature, len(self.states))
        if number == len(self.states):
            self.states.append(signature)
        return number, count

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Where each key is, or the free slot where its search ends."""
        mask = len(self.keys) - 1
        at = ((keys * 0x9E3779B97F4A7C1) >> 20) & mask
        open_ = np.flatnonzero((self.keys[at] != keys) & (self.keys[at] >= 0))
        while len(open_):
            at[open_] = (at[open_] + 1) & mask
            found = self.keys[at[open_]]
            open_ = open_[(found != keys[open_]) & (found >= 0)]
        return at

    def _store(self, keys: np.ndarray, targets: np.ndarray, counts: np.ndarray) -> None:
        if 2 * (self.used + len(keys)) > len(self.keys):
            held = self.keys >= 0
            old = self.keys[held], self.targets[held], self.counts[held]
            self._room(2 * max(len(self.keys), 1 << (2 * len(keys)).bit_length()))
            self._store(*old)
        self.used += len(keys)
        while len(keys):  # of keys that meet in a free slot, one gets it and the others search on
            at = self._slots(keys)
            self.keys[at] = keys
            won = self.keys[at] == keys
            self.targets[at[won]], self.counts[at[won]] = targets[won], counts[won]
            keys, targets, counts = keys[~won], targets[~won], counts[~won]

    def _read(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, entered: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray]:
        """Read chunks side by side, each from its entering state: final states and counts."""
        order = np.argsort(-sizes, kind="stable")
        at, state = starts[order], entered[order]
        total = np.zeros(len(order), np.int64)
        longest = int(sizes.max(initial=0))
        active = np.searchsorted(-sizes[order], -np.arange(longest), "left")
        for step, n in enumerate(active):
            keys = state[:n] << 8 | data[at[:n] + step]
            slots = self._slots(keys)
            new = np.unique(keys[self.keys[slots] < 0])
            if len(new):
                learned = np.array([self._transition(key >> 8, key & 255) for key in new.tolist()])
                self._store(new, learned[:, 0], learned[:, 1])
                slots = self._slots(keys)
            state[:n] = self.targets[slots]
            total[:n] += self.counts[slots]
        final, counts = np.empty_like(state), np.empty_like(total)
        final[order], counts[order] = state, total
        return final, counts

    def _kind(self, character: str) -> int:
        """What the splitting rule takes a character for: it keeps equal kinds together."""
        for kind, before in ((_LETTER, "a"), (_DIGIT, "1"), (_OTHER, "!")):
            if len(self.splitter.pre_tokenize_str(before + character)) == 1:
                return kind
        return _SPACE

    def _piece_starts(self, points: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Whether a piece starts at each character; ``first`` marks where texts start."""
        kinds = self.kinds[points]
        for point in np.unique(points[kinds == _UNKNOWN]).tolist():
            self.kinds[point] = self._kind(chr(point))
        kinds = self.kinds[points]
        space, ends = kinds == _SPACE, np.roll(first, -1)
        starts = (kinds != np.roll(kinds, 1)) & (np.roll(points, 1) != 32)
        # Of several spaces before a word, the last one is apart from the others.
        starts |= first | space & ~(np.roll(space, -1) | ends)
        quotes = np.flatnonzero((points == 39) & starts & ~ends)
        padded, closed = np.append(points, [0, 0, 0]), np.append(first, [True] * 4)
        for ending in _ENDINGS:
            size = len(ending)
            fits = np.all([(padded[quotes + 1 + k] == ord(c)) & ~closed[quotes + 1 + k] for k, c in enumerate(ending)], axis=0)
            found = quotes[fits]
            starts[found + 1] = False
            after = found + 1 + size
            starts[after[after < len(starts)]] = True
        return starts

    def _count(self, texts: list[str]) -> np.ndarray:
        """Numbers of tokens of texts that are not empty and hold no added tokens."""
        joined = "".join(texts)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.int64)
        text_starts = np.cumsum([0, *map(len, texts)])[:-1]
        first = np.zeros(len(points), bool)
        first[text_starts] = True
        pieces = np.flatnonzero(self._piece_starts(points, first))
        widths = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
        offsets = np.cumsum(widths) - widths
        data = np.frombuffer(joined.encode(), np.uint8).astype(np.int64)
        begins = offsets[pieces]
        sizes = np.diff(begins, append=len(data))

        counts = np.zeros(len(pieces), np.int64)
        short = sizes <= self.part
        counts[short] = self._read(data, begins[short], sizes[short], np.zeros(int(short.sum()), np.int64))[1]
        if not short.all():
            counts[~short] = self._count_long(data, begins[~short], sizes[~short])
        return np.add.reduceat(counts, np.searchsorted(pieces, text_starts))

    def _count_long(self, data: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Numbers of tokens of long pieces, by composing the state maps of their parts."""
        parts = -(-sizes // self.part)
        piece = np.repeat(np.arange(len(sizes)), parts)
        within = np.arange(len(piece)) - np.repeat(np.cumsum(parts) - parts, parts)
        at = begins[piece] + within * self.part
        length = np.minimum(self.part, begins[piece] + sizes[piece] - at)
        maps: list[dict[int, tuple[int, int]]] = [{} for _ in at]
        entered = np.zeros(len(at), np.int64)
        missing = np.arange(len(at))
        while len(missing):
            final, counts = self._read(data, at[missing], length[missing], entered[missing])
            for k, state, to, count in zip(missing.tolist(), entered[missing].tolist(), final.tolist(), counts.tolist()):
                maps[k][state] = to, count
            total, wanted, state = np.zeros(len(sizes), np.int64), [], 0
            for k, (owner, place) in enumerate(zip(piece.tolist(), within.tolist())):
                state = state if place else 0
                if state not in maps[k]:
                    wanted.append(k)
                    entered[k] = state
                    state = next(iter(maps[k].values()))[0]  # most parts end alike however entered
                    continue
                state, count = maps[k][state]
                total[owner] += count
            missing = np.array(wanted, np.int64)
        return total

    def count(self, texts: list[str | None]) -> np.ndarray:
        """The number of tokens of each whole text; 0 for null and empty ones."""
        totals = np.zeros(len(texts), np.int64)
        owners: list[int] = []
        waiting: list[str] = []
        size = 0

        def flush() -> None:
            nonlocal size
            if waiting:
                np.add.at(totals, owners, self._count(waiting))
            owners.clear()
            waiting.clear()
            size = 0
            if len(self.states) > _MOST_STATES:
                self._clear()

        for i, text in enumerate(texts):
            between = self.added.split(text) if text and self.added else [text or ""]
            totals[i] += len(between) - 1
            for section in between:
                at = 0
                while at < len(section):
                    cut = _WORD_START.search(section, at + _BATCH_CHARS)
                    end = cut.start() if cut else len(section)
                    owners.append(i)
                    waiting.append(section[at:end])
                    size, at = size + end - at, end
                    if size >= _BATCH_CHARS:
                        flush()
        flush()
        return totals


_counters: dict[str, TokenCounter] = {}


def counter(path: str) -> TokenCounter:
    """This process's transducer for a vocabulary file; later tasks reuse its states."""
    if path not in _counters:
        _counters[path] = TokenCounter(path)
    return _counters[path]


def token_count(text: Column, vocabulary: str) -> Column:
    """The number of tokens of a whole text, as the ``tokenizers`` library gives them
    without special tokens around it; 0 for null. ``vocabulary`` is a file that
    every executor can read."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(counter(vocabulary).count(list(texts)))

    return count(text)


def count_tokens(docs: DataFrame, vocabulary: str | None = None, limit: int = LIMIT) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for each row of ``docs``.

    A null text counts like an empty one: no bytes and no tokens. Repeated rows
    and rows without an id are counted like any other; other columns are left
    out. An empty table gives an empty result.
    """
    tokens = token_count(F.col("text"), vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        tokens.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """How many tokens each document has, and whether it is too long for one training sequence."""
    return count_tokens(read_corpus(spark, base))
