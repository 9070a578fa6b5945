"""Byte-level BPE encoding and decoding.

A text piece is encoded without a merge loop. The tokens that match at every
byte are found in the trie of an Aho-Corasick automaton, and the exact merge
result is the only chain of tokens in which every adjacent pair is
compatible, that is, in which merging the pair's bytes by rank would give the
same two tokens again. The encoder walks forward with the longest match and
steps back to a shorter one where the pair isn't compatible; every byte
position is given up at most once, so the work is linear in the piece.

The automaton works on text, so bytes are mapped to the Latin-1 characters of
the same number.

Most pieces of a corpus recur. A batch is therefore cut into units, a run of
white space with the ink that follows, each distinct unit is encoded once and
the batch's ids are gathered from the units' ids.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import text as tx
from ledgerline.plans import workspace

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Encoded units that a process remembers; with more, it starts anew.
RECENT_UNITS = 400_000

#: Bytes that can stand before the last byte of a character that is Unicode white space or a control character.
_BEFORE_WIDE_SPACE = np.zeros(256, bool)
_BEFORE_WIDE_SPACE[[0xC2, 0x9A, 0x80, 0x81]] = True


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, by id: lines of base64 text and rank."""
    with open(path, "rb") as lines:
        pairs = [(int(rank), base64.b64decode(token)) for token, rank in (line.split() for line in lines if line.strip())]
    pairs.sort()
    if [rank for rank, _ in pairs] != list(range(len(pairs))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [token for _, token in pairs]


def read_vocabulary(path: str) -> list[bytes]:
    """The tokens of a byte-level BPE model in JSON, by id, without special tokens.

    The file writes a byte as a printable character: printable Latin-1 bytes
    stand for themselves, the others follow from U+0100 on in order.
    """
    with open(path, encoding="utf-8") as f:
        model = json.load(f)
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE]
    rest = [b for b in range(256) if b not in set(plain)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    special = {t["content"] for t in model.get("added_tokens", []) if t.get("special")}
    vocab = sorted((i, t) for t, i in model["model"]["vocab"].items() if t not in special)
    if [i for i, _ in vocab] != list(range(len(vocab))):
        raise ValueError(f"{path}: ids must run from 0 without gaps")
    return [bytes(byte_of[c] for c in t) for _, t in vocab]


class BytePairEncoder:
    """Exact byte-pair merges by rank for a vocabulary of byte strings."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens = tokens
        self.rank = {t: i for i, t in enumerate(tokens)}
        if missing := [b for b in range(256) if bytes([b]) not in self.rank]:
            raise ValueError(f"{len(missing)} single bytes have no token")
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(self.lengths)])
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._by_text = {t.decode("latin-1"): i for i, t in enumerate(tokens)}
        self._sizes = [len(t) for t in tokens]
        self._longest = max(self._sizes)
        self._trie = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self._by_text:
            self._trie.add_word(token)
        self._halves: dict[int, tuple[int, int] | None] = {}
        self._shorter: dict[int, int] = {}
        self._fits: dict[int, bool] = {}
        self.recent_units: dict[bytes, tuple[int, ...]] = {}

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for one that no merge makes.

        They are what the merges of lower rank leave of the token's bytes.
        """
        if token not in self._halves:
            whole = self.tokens[token]
            left = self._merged(whole, token) if len(whole) > 1 else []
            self._halves[token] = (left[0], left[1]) if len(left) == 2 else None
        return self._halves[token]

    def _merged(self, piece: bytes, below: int) -> list[int]:
        """Merge by rank, with ranks under ``below`` only. Run once for a token of the vocabulary."""
        parts = [piece[i: i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            best, at = min((self.rank.get(parts[i] + parts[i + 1], below), i) for i in range(len(parts) - 1))
            if best >= below:
                break
            parts[at: at + 2] = [parts[at] + parts[at + 1]]
        return [self.rank[p] for p in parts]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens together gives these two tokens.

        Undo the later merge of the two again and again: if at any moment the
        tokens that touch at the border would have merged earlier than the
        merge being undone, the border would not have survived.
        """
        key = left * len(self.tokens) + right
        if key not in self._fits:
            limit, fits, a, b = len(self.tokens), True, left, right
            while True:
                joint = self.rank.get(self.tokens[a] + self.tokens[b])
                if joint is not None and joint < limit and self.halves(joint) == (a, b):
                    fits = False
                    break
                split_a, split_b = self.halves(a), self.halves(b)
                if split_a is None and split_b is None:
                    break
                # At equal ranks merges go from left to right, so the right one was made last.
                if split_b is None or (split_a is not None and a > b):
                    limit, a = a, split_a[1]
                else:
                    limit, b = b + 1, split_b[0]
            self._fits[key] = fits
        return self._fits[key]

    def encode(self, piece: bytes) -> tuple[int, ...]:
        """The ids that merging ``piece`` by rank gives."""
        whole = self.rank.get(piece)
        if whole is not None:
            return (whole,)
        text, size, sizes, known, count = piece.decode("latin-1"), len(piece), self._sizes, self._fits, len(self.tokens)
        dead: set[int] = set()  # positions from which no chain reaches the end
        path: list[int] = []
        at, last, token = 0, -1, self._match(text, 0)
        while True:
            to = at + sizes[token]
            if to not in dead:
                fits = last < 0 or known.get(last * count + token)
                if fits is None:
                    fits = self.compatible(last, token)
                if fits:
                    path.append(token)
                    if to == size:
                        return tuple(path)
                    at, last, token = to, token, self._match(text, to)
                    continue
            token = self._next_shorter(token)
            while token < 0:
                dead.add(at)
                token = path.pop()
                at -= sizes[token]
                last = path[-1] if path else -1
                token = self._next_shorter(token)

    def _match(self, text: str, at: int) -> int:
        """The longest token at a place of the text."""
        near = text[at: at + self._longest]
        length = self._trie.longest_prefix(near)
        by_text = self._by_text
        while (token := by_text.get(near[:length])) is None:
            length -= 1
        return token

    def _next_shorter(self, token: int) -> int:
        """The longest token that is a proper prefix of this one; -1 for a single byte."""
        known = self._shorter.get(token)
        if known is None:
            whole = self.tokens[token]
            known = self._shorter[token] = next(
                (self.rank[whole[:n]] for n in range(len(whole) - 1, 0, -1) if whole[:n] in self.rank), -1)
        return known

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        ids = np.asarray(ids, np.int64)
        return self.bytes[tx.ragged(self.offsets[ids], self.lengths[ids])].tobytes()


def closed(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the byte before each place ends ink: no white space, ASCII or Unicode, and no control character."""
    last = data[at - 1]
    return (last > 0x20) & ~((last >= 0x80) & _BEFORE_WIDE_SPACE[data[at - 2]])


def unit_starts(piece: tx.TextSlice) -> np.ndarray:
    """Where units begin: at each text, and where ASCII white space follows ink.

    No match of the split pattern crosses such a place, and none looks past
    it. After a character that may be Unicode white space or a control
    character there is no cut, so that a run of white space stays whole.
    """
    data = piece.data
    cut = np.zeros(len(data), bool)
    at = np.flatnonzero(tx.WHITE[data[1:]] & (data[:-1] > 0x20)) + 1
    cut[at[closed(data, at)]] = True
    cut[piece.offsets[:-1][np.diff(piece.offsets) > 0]] = True
    return np.flatnonzero(cut)


@dataclass
class Units:
    """The distinct units of a slice: their spans, each unit's number among them, and the units of each text."""

    starts: np.ndarray
    ends: np.ndarray
    number: np.ndarray
    per_text: np.ndarray

    def gather(self, ids: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts and their number in each text; distinct unit i has ids[begins[i]:begins[i] + sizes[i]]."""
        lengths = sizes[self.number]
        totals = np.concatenate([[0], np.cumsum(lengths)])
        ends = np.cumsum(self.per_text)
        return ids[tx.ragged(begins[self.number], lengths)], totals[ends] - totals[ends - self.per_text]


def distinct_units(piece: tx.TextSlice) -> Units:
    """The slice's distinct units."""
    starts = unit_starts(piece)
    ends = np.append(starts[1:], len(piece.data))
    _, where, number = np.unique(tx.SpanHasher(piece.data)(starts, ends), return_index=True, return_inverse=True)
    return Units(starts[where], ends[where], number, np.diff(np.searchsorted(starts, piece.offsets)))


@lru_cache(maxsize=4)
def encoder(path: str) -> BytePairEncoder:
    """The encoder of a vocabulary file, built once in each Python process."""
    return BytePairEncoder(read_vocabulary(path) if path.endswith(".json") else read_ranks(path))


def encode_units(units: list[bytes], coder: BytePairEncoder, pattern: regex.Pattern) -> list[tuple[int, ...]]:
    """The ids of every unit, each match of the split pattern encoded separately."""
    recent = coder.recent_units
    if len(recent) > RECENT_UNITS:
        recent.clear()
    found = []
    for unit in units:
        ids = recent.get(unit)
        if ids is None:
            ids = tuple(i for match in pattern.findall(unit.decode("utf-8")) for i in coder.encode(match.encode("utf-8")))
            if len(unit) <= 64:
                recent[unit] = ids
        found.append(ids)
    return found


def encode_batch(column: pa.Array, coder: BytePairEncoder, pattern: regex.Pattern,
                 ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per slice of a text column: its first row, the ids of all its texts, and the number of ids of each text."""
    for piece in tx.slices(column, 2 * tx.SLICE_BYTES):
        units, raw = distinct_units(piece), piece.data.tobytes()
        encoded = encode_units([raw[a:b] for a, b in zip(units.starts.tolist(), units.ends.tolist())], coder, pattern)
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        flat = np.fromiter(chain.from_iterable(encoded), np.uint32, int(sizes.sum()))
        yield piece.first, *units.gather(flat, np.cumsum(sizes) - sizes, sizes)


@lru_cache(maxsize=4)
def joint_encoder(path: str, pattern: str = SPLIT_PATTERN) -> tuple[tiktoken.Encoding, np.ndarray]:
    """tiktoken's encoder of a vocabulary file, and the bytes of each token."""
    tokens = read_vocabulary(path) if path.endswith(".json") else read_ranks(path)
    ranks = {token: i for i, token in enumerate(tokens)}
    return tiktoken.Encoding(path, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}), np.array([len(t) for t in tokens], np.int64)


def encode_batch_jointly(column: pa.Array, coder: tiktoken.Encoding, token_bytes: np.ndarray,
                         ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The same as ``encode_batch``, for when only ids are needed: tiktoken encodes a slice's distinct units in one text.

    Units that begin with white space and end with ink can follow each other
    in any order without a match across them. The others, at the ends of
    texts, are encoded one by one. Token lengths tell the units' ids apart.
    """
    for piece in tx.slices(column, 2 * tx.SLICE_BYTES):
        units = distinct_units(piece)
        alone = ~(tx.WHITE[piece.data[units.starts]] & closed(piece.data, units.ends))
        order = np.argsort(alone, kind="stable")
        lengths = (units.ends - units.starts)[order]
        raw = piece.data[tx.ragged(units.starts[order], lengths)].tobytes()
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        cuts = [0, *bounds[np.count_nonzero(~alone):].tolist()]
        found = [coder.encode_ordinary(raw[a:b].decode("utf-8")) for a, b in pairwise(cuts)]
        ids = np.fromiter(chain.from_iterable(found), np.uint32, sum(map(len, found)))
        upto = np.searchsorted(np.cumsum(token_bytes[ids]), bounds, side="right")
        begins, sizes = np.empty((2, len(order)), np.int64)
        begins[order], sizes[order] = upto[:-1], np.diff(upto)
        yield piece.first, *units.gather(ids, begins, sizes)


def digest_texts(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode every whole text and decode the ids again; one row per document with digests of both.

    Returns the id, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    commas) and ``decoded_sha256`` (of the decoded bytes), the latter equal to
    the SHA-256 of the text. A null or empty text has no tokens and the
    digests of nothing. Rows with the same id each get a row; other columns of
    ``docs`` are ignored. ``vocabulary`` is a file that every worker can read.
    """
    narrow = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    split = pattern

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, compiled = encoder(vocabulary), regex.compile(split)
        decimal = np.array([str(i) for i in range(len(coder.tokens))], object)
        for batch in batches:
            sizes, of_ids, of_bytes = [], [], []
            for _, ids, counts in encode_batch(batch.column("text"), coder, compiled):
                at = 0
                for n in counts.tolist():
                    own = ids[at: at + n]
                    at += n
                    sizes.append(n)
                    of_ids.append(hashlib.sha256(",".join(decimal[own].tolist()).encode()).hexdigest())
                    of_bytes.append(hashlib.sha256(coder.decode(own)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())],
                names=["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = narrow.schema["id"].dataType.simpleString()
    workspace.ship_library(docs.sparkSession)
    done = narrow.mapInArrow(digests, f"id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    return done.withColumnRenamed("id", id_column)


def document_token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode all ``documents`` with the multilingual byte-level vocabulary and check the way back."""
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return digest_texts(docs, os.path.join(files, "byte_bpe_multi_50k.tiktoken"))
