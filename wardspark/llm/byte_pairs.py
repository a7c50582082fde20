"""Byte-pair encoding and decoding by a tokenization automaton.

The automaton reads token ids and accepts exactly the right encodings.  It
starts with one state in which any byte may follow any other, and each merge
rule ``u v -> uv`` changes it by a small gadget:

* the state behind ``u`` loses its arc ``v``, since the two would have merged;
* every state that has an arc ``u`` gets an arc ``uv``, which leads to where
  ``v`` led at that time.

So the state behind a token is that of its right part when the token was made,
less the arcs cut later and plus those of later tokens whose left part it has.
``Automaton.follows`` reads a transition from these gadgets and keeps it in a
table.  A string has one accepted path, found from left to right over the
tokens that match at each place.  Decoding emits the bytes on the arcs.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardspark.llm.common import corpus_table, text_slices, tokenizer_file
from wardspark.llm.spans import WordMemory, gathered, text_bytes

BYTE_TOKENIZER = "byte_bpe_50k.json"
#: How the tokenizer splits text before it merges anything.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_BEHIND = np.zeros(256, bool)
_BEHIND[[*b".,;:!?*$%&#"]] = True
#: Transitions kept in the table; when full it starts afresh.
TABLE = 2_000_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files, and the byte."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(rest)}


class Automaton:
    """Tokenization automaton of a byte-level vocabulary with its merges in order."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]]):
        letters = byte_letters()
        spelled = {t: bytes(letters[c] for c in t) for t in vocab if all(c in letters for c in t)}
        self.labels = {i: spelled[t] for t, i in vocab.items() if t in spelled}
        size = max(vocab.values()) + 1
        self._made = [-1] * size
        self._left, self._right = [-1] * size, [-1] * size
        self._rule: dict[tuple[int, int], int] = {}
        for k, (a, b) in enumerate(merges):
            u, v, uv = vocab[a], vocab[b], vocab[a + b]
            if self._made[uv] >= 0:
                raise ValueError(f"two merges make the token {a + b!r}")
            self._made[uv], self._left[uv], self._right[uv], self._rule[u, v] = k, u, v, k
        # Tokens by their bytes, and -1 for other beginnings of tokens, so that matching stops when no token can go on.
        tokens = {label: i for i, label in self.labels.items() if len(label) == 1 or self._made[i] >= 0}
        self._matches = dict.fromkeys((label[:n] for label in tokens for n in range(1, len(label))), -1) | tokens
        self._table: dict[int, bool] = {}

    def follows(self, u: int, v: int) -> bool:
        """Whether the finished automaton has an arc ``v`` in the state behind ``u``."""
        key = u << 32 | v
        known = self._table.get(key)
        if known is None:
            if len(self._table) > TABLE:
                self._table.clear()
            known = self._table[key] = self._arc(u, v)
        return known

    def _arc(self, u: int, v: int) -> bool:
        made, left, right, rule = self._made, self._left, self._right, self._rule
        time = len(rule)
        while True:
            cut = rule.get((u, v), time)
            if cut < time:
                return False
            if made[u] < 0 and made[v] < 0:
                return True
            if made[v] >= made[u]:  # v came later: it needs the arc of its left part, after that merge's own cut
                v, time = left[v], made[v] + 1
            else:  # u came later: its state is a copy of that behind its right part
                u, time = right[u], made[u]

    def encode(self, word: bytes) -> list[int]:
        """The accepted path over ``word``.

        Each step takes the longest token that the state allows.  Only one
        accepted path leads to any place, so a place that turns out to have no
        way on is never tried again.
        """
        n, matches, follows = len(word), self._matches, self.follows
        path: list[int] = []
        untried: list[list[tuple[int, int]]] = []
        places, closed, at = [0], set(), 0
        while at < n:
            found, stop = [], at + 1
            while stop <= n and (token := matches.get(word[at:stop])) is not None:
                if token >= 0:
                    found.append((token, stop))
                stop += 1
            untried.append(found)
            while True:
                while untried and not untried[-1]:
                    untried.pop()
                    closed.add(places.pop())
                    path.pop()
                token, stop = untried[-1].pop()
                if stop not in closed and (len(untried) == 1 or follows(path[len(untried) - 2], token)):
                    break
            path.append(token)
            places.append(stop)
            at = stop
        return path


class ByteEncoder:
    """Encodes and decodes texts with the tokenizer described by the JSON text ``spec``."""

    def __init__(self, spec: str):
        model = json.loads(spec)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["model"]["merges"]]
        self.automaton = Automaton(model["model"]["vocab"], merges)
        self._added = {t["content"].encode(): t["id"] for t in model["added_tokens"]}
        self._split = regex.compile(SPLIT)
        names = "|".join(regex.escape(t["content"]) for t in model["added_tokens"])
        self._parts = regex.compile(f"({names})") if names else None
        self._memory = WordMemory(self._learn, "<u4")
        labels = self.automaton.labels | {i: name for name, i in self._added.items()}
        sizes = np.array([len(labels.get(i, b"")) for i in range(max(labels) + 1)])
        self._pool = np.frombuffer(b"".join(labels.get(i, b"") for i in range(len(sizes))), np.uint8)
        self._size, self._at = sizes, np.cumsum(sizes) - sizes

    def _learn(self, runs: list[bytes]) -> list[np.ndarray]:
        return [np.array(self.encode_run(run.decode()), "<u4") for run in runs]

    def encode_run(self, text: str) -> list[int]:
        """Ids of one text: added tokens as such, the rest split into words and each word encoded."""
        out: list[int] = []
        for part in self._parts.split(text) if self._parts and self._parts.search(text) else [text]:
            raw = part.encode()
            if raw in self._added:
                out.append(self._added[raw])
            else:
                for word in self._split.findall(part):
                    out += self.automaton.encode(word.encode())
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the n + 1 positions at which texts begin; null counts as empty."""
        data, at = text_bytes(texts)
        begin = run_begins(data, at)
        ids, bounds = self._memory.lookup(data, begin, np.append(begin[1:], len(data)).astype(np.int64))
        return ids, bounds[np.searchsorted(begin, at)]

    def decode(self, ids: np.ndarray) -> str:
        """The text that the arcs ``ids`` spell; bytes that form no character become U+FFFD."""
        return gathered(self._pool, self._at[ids], self._size[ids])[0].tobytes().decode(errors="replace")


def run_begins(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Places where ``data`` can be cut without changing its split into words: before a single blank or around a
    single line break between two visible characters, between a letter and a punctuation mark, and at the beginning of
    each text.

    Visible are ASCII characters and those of two bytes from U+00C0 on; none of them is white space.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    lead = (data >= 0xC3) & (data <= 0xDF)
    visible = ((data > 32) & (data < 127)) | lead
    visible[1:] |= lead[:-1]
    cut = np.zeros(n, bool)
    between = visible[:-2] & visible[2:]
    cut[1:-1] = between & ((data[1:-1] == 32) | (data[1:-1] == 10))
    cut[2:] |= between & (data[1:-1] == 10)
    cut[1:] |= _LETTER[data[:-1]] & _BEHIND[data[1:]]
    cut[at[at < n]] = True
    return np.flatnonzero(cut)


def encode_and_decode(docs: DataFrame, spec: str) -> DataFrame:
    """Token ids of every text (binary, little-endian uint32) and the text decoded from them.

    A null text counts as empty; rows with a null or repeated doc_id are kept.
    """
    def coded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(spec)
        for rows in text_slices(batches):
            ids, at = encoder.encode(rows.column("text"))
            parts = [ids[a:b] for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array([p.tobytes() for p in parts], pa.binary()),
                 pa.array([encoder.decode(p) for p in parts], pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        coded, "doc_id long, ids binary, decoded string")


def corpus_byte_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Token count and checksums of every document's ids and of the text decoded from them."""
    coded = encode_and_decode(corpus_table(spark, root, "documents"), tokenizer_file(BYTE_TOKENIZER))
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
