"""Byte-level BPE encoding and decoding with a lazily built transducer.

BPE has a property that lets it run left to right: every prefix of a piece
has one encoding, and a sequence of tokens is an encoding exactly if each
pair of neighbours is one.  So the merges can be read as a finite-state
transducer.  A state holds, for each place where the current token may have
begun, the tokens before it and the bytes read since.  Tokens that all these
agree on are emitted at once; the longest token bounds how long that takes.
States and transitions are only built when a text first needs them, and kept.

Decoding is a stream as well: an incremental UTF-8 decoder holds back the
bytes of a character until it is complete.
"""

from __future__ import annotations

import base64
import codecs
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from os.path import commonprefix

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How byte-level vocabularies split a text before merging: English
#: contractions, letters, digits, other symbols, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces and states kept per worker process; all are dropped when one limit is reached.
MAX_PIECES = 200_000
MAX_STATES = 250_000


class Transducer:
    """Encodes pieces of text by the merge ranks of a vocabulary.

    States, tokens and nodes of the vocabulary's prefix tree are numbers, which
    keeps the tables small and spares the garbage collector.  A state stands for
    its branches ``(pending tokens, token before the open one, node of the open
    one)``; in the last branch no token is open.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.children: dict[int, int] = {}
        self.token_at = [-1]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                node = self.children.setdefault(node << 8 | byte, len(self.token_at))
                if node == len(self.token_at):
                    self.token_at.append(-1)
            self.token_at[node] = rank
        self.parts: dict[bytes, list[bytes]] = {}
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.reset()

    def reset(self) -> None:
        start = (((), -1, 0),)
        self.branches = [start]
        self.states = {start: 0}
        self.next: dict[int, tuple[int, tuple[int, ...]]] = {}
        self.neighbours.clear()

    def encode(self, piece: bytes) -> list[int]:
        if len(self.states) > MAX_STATES:
            self.reset()
        state, tokens, known = 0, [], self.next
        for byte in piece:
            state, emitted = known.get(state << 8 | byte) or self.step(state, byte)
            if emitted:
                tokens += emitted
        return tokens + list(self.branches[state][-1][0])

    def step(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """Build the transition of ``state`` on ``byte``."""
        arc, branches, closed = state << 8 | byte, [], None
        for tokens, before, node in self.branches[state]:
            node = self.children.get(node << 8 | byte)
            if node:
                branches.append((tokens, before, node))
                token = self.token_at[node]
                if closed is None and token >= 0 and self.adjacent(before, token):
                    closed = ((*tokens, token), token, 0)
        branches.append(closed)
        emitted = branches[0][0] and commonprefix([tokens for tokens, _, _ in branches])
        if emitted:
            branches = [(tokens[len(emitted):], before, node) for tokens, before, node in branches]
        state = tuple(branches)
        reached = self.states.setdefault(state, len(self.branches))
        if reached == len(self.branches):
            self.branches.append(state)
        self.next[arc] = found = (reached, emitted)
        return found

    def adjacent(self, before: int, token: int) -> bool:
        """Whether BPE leaves the two tokens side by side; any token may come first (after -1)."""
        if before < 0:
            return True
        found = self.neighbours.get((before, token))
        if found is None:
            found = self.neighbours[before, token] = self.stay_apart(self.tokens[before], self.tokens[token])
        return found

    def stay_apart(self, left: bytes, right: bytes) -> bool:
        """Undoes the merges next to the boundary, latest first.  If the parts
        that meet there could have merged sooner than what was undone, they
        would have.  Of equal ranks, the left merge comes first.
        """
        until = len(self.ranks)
        while len(left) > 1 or len(right) > 1:
            if self.ranks.get(left + right, until) < until:
                return False
            if len(left) > 1 and (len(right) < 2 or self.ranks[left] > self.ranks[right]):
                until, left = self.ranks[left], self.halves(left)[1]
            else:
                until, right = self.ranks[right] + 1, self.halves(right)[0]
        return self.ranks.get(left + right, until) >= until

    def halves(self, token: bytes) -> list[bytes]:
        """The two parts whose merge makes the token."""
        if token not in self.parts:
            self.parts[token] = self.merge(token, self.ranks[token])
        return self.parts[token]

    def merge(self, text: bytes, limit: int) -> list[bytes]:
        """Apply the merges of ranks below ``limit`` in order of rank."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, limit), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= limit:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts


class Pieces(dict):
    """Token ids of each piece of text, as little-endian 32-bit integers."""

    def __init__(self, transducer: Transducer) -> None:
        super().__init__()
        self.transducer = transducer

    def __missing__(self, piece: str) -> bytes:
        if len(self) > MAX_PIECES:
            self.clear()
        self[piece] = ids = array("I", self.transducer.encode(piece.encode())).tobytes()
        return ids


class Tokenizer:
    def __init__(self, vocabulary: bytes, split: str = SPLIT) -> None:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pieces = Pieces(Transducer(ranks))
        self.split = regex.compile(split)

    def encode(self, text: str) -> bytes:
        """The token ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.pieces.__getitem__, self.split.findall(text)))

    def decode(self, ids: bytes) -> str:
        return "".join(self.decode_stream(ids[i:i + 65536] for i in range(0, len(ids), 65536)))

    def decode_stream(self, blocks: Iterable[bytes]) -> Iterator[str]:
        """Text of blocks of token ids, each as soon as its characters are complete."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for block in blocks:
            yield decoder.decode(b"".join(map(self.tokens.__getitem__, array("I", block))))
        yield decoder.decode(b"", final=True)


@lru_cache(maxsize=2)
def tokenizer(vocabulary: bytes, split: str) -> Tokenizer:
    """One tokenizer per worker process, so that its states are kept between batches."""
    return Tokenizer(vocabulary, split)


def read_vocabulary(path: str) -> bytes:
    """A rank file: a base64 token and its rank on each line.  It is read once
    and sent to the tasks; its size does not depend on the data."""
    with open(path, "rb") as file:
        return file.read()


def encoded(text: Column, vocabulary: bytes, split: str = SPLIT) -> Column:
    """Token ids of a text column as binary: little-endian unsigned 32-bit
    integers.  Special tokens are ordinary text; null counts as empty."""

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        own = tokenizer(vocabulary, split)
        return pd.Series([own.encode(t or "") for t in texts], dtype=object)

    return encode(text)


def decoded(ids: Column, vocabulary: bytes) -> Column:
    """The text of a column that :func:`encoded` made."""

    @F.pandas_udf("string")
    def decode(values: pd.Series) -> pd.Series:
        own = tokenizer(vocabulary, SPLIT)
        return pd.Series([own.decode(v or b"") for v in values], dtype=object)

    return decode(ids)


def round_trip(text: Column, vocabulary: bytes, split: str = SPLIT) -> Column:
    """A struct of the token ids, as :func:`encoded` gives them, and the text
    ``decoded`` from them again.  One worker process does both, and each text
    is encoded once."""

    @F.pandas_udf("ids binary, decoded string")
    def code(texts: pd.Series) -> pd.DataFrame:
        own = tokenizer(vocabulary, split)
        ids = [own.encode(t or "") for t in texts]
        return pd.DataFrame({"ids": pd.Series(ids, dtype=object), "decoded": pd.Series(map(own.decode, ids), dtype=object)})

    return code(text)
