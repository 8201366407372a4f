"""Byte-level BPE encoding and decoding by speculation.

Most words encode the same way under two very different rules: taking the longest token from
the left, and applying the merges in order.  So the longest match proposes the tokens of each
new word, one vectorised test over all adjacent pairs finds the words where the proposal can't
be what the merges give, and only those go through the exact merge.

Why pairs are enough: merges apply in order of rank, so a proposal fails only if some merge joins
two pieces across a token boundary.  Which pieces touch a boundary, and for how long, depends on
the two tokens beside it alone.

Encoded texts are binary columns of little-endian unsigned 32-bit ids, ready to be appended to a
training file.  Null text counts as empty; an empty text has no tokens.
"""

from __future__ import annotations

import heapq
import itertools
import json
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.fingerprints import chunks, release_memory

#: How byte-level tokenizers split text before they merge.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Words a task remembers before it starts afresh; bounds its memory, not its results.
REMEMBERED_WORDS = 400_000
#: Words of more bytes are merged one by one.
SHORT = 64
NEVER, BETWEEN = np.int64(1) << 40, "\u0100"


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file: itself if printable, else one past 255."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def token_bytes(spec: dict) -> list[bytes]:
    """What each id stands for."""
    byte_of = _byte_characters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    found = [b""] * (max([*spec["model"]["vocab"].values(), *special.values()]) + 1)
    for token, i in spec["model"]["vocab"].items():
        if token not in special:
            found[i] = bytes(byte_of[c] for c in token)
    for text, i in special.items():
        found[i] = text.encode()
    return found


class _WordIndex(dict):
    """Numbers words in order of first use."""

    def __missing__(self, word):
        self[word] = n = len(self)
        return n


class ByteBpe:
    """Encoder for one byte-level BPE vocabulary in the tokenizers library's JSON format."""

    def __init__(self, spec: dict):
        ids, self.bytes = spec["model"]["vocab"], token_bytes(spec)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size, special = len(self.bytes), set(self.special.values())
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        a = np.array([ids[x] for x, _ in pairs], np.int64)
        b = np.array([ids[y] for _, y in pairs], np.int64)
        made = np.array([ids[x + y] for x, y in pairs], np.int64)
        ranks = np.arange(len(pairs), dtype=np.int64)
        self.left, self.right, self.rank = np.full(size, -1), np.full(size, -1), np.full(size, -1, np.int64)
        self.left[made], self.right[made], self.rank[made] = a, b, ranks
        if len(np.unique(made)) < len(made) or (np.maximum(self.rank[a], self.rank[b]) >= ranks).any():
            raise ValueError("each merge must make a new token out of earlier ones")
        order = np.argsort(a << 32 | b)
        self.pair_keys, self.pair_ranks, self.made = (a << 32 | b)[order], ranks[order], made
        self.merges = dict(zip(zip(a.tolist(), b.tolist(), strict=True), zip(ranks.tolist(), made.tolist(), strict=True), strict=True))
        # A token that its own bytes don't encode to can't occur in any result.
        reachable = self.rank < 0
        own = self.first_merge(a, b) == ranks
        for t, l, r, ok in zip(made.tolist(), a.tolist(), b.tolist(), own.tolist(), strict=True):
            reachable[t] = ok and reachable[l] and reachable[r]
        self.ids = {x: i for i, x in enumerate(self.bytes) if x and reachable[i] and i not in special}
        self.single = [self.ids[bytes([b])] for b in range(256)]
        self.match = ahocorasick.Automaton()
        for text, i in self.ids.items():
            self.match.add_word(text.decode("latin-1"), i)
        self.match.make_automaton()
        self.find_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self._forget()

    def first_merge(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For tokens a next to b: the rank of the first merge across their boundary, or NEVER.

        Walks the pieces that end a and those that start b.  A piece exists until it is merged
        within its own token; of equal merges the leftmost goes first.
        """
        first, x, x_until = np.full(len(a), NEVER), a, np.full(len(a), NEVER)
        rows = np.arange(len(a))
        while len(rows):
            y, y_until, at = b[rows], np.full(len(rows), NEVER), np.arange(len(rows))
            while len(at):
                key = x[at] << 32 | y
                rank = self.rank_of(key)
                crosses = (rank < x_until[at]) & (rank <= y_until)
                np.minimum.at(first, rows[at[crosses]], rank[crosses])
                deeper = self.left[y] >= 0
                at, y, y_until = at[deeper], self.left[y[deeper]], self.rank[y[deeper]]
            deeper = self.right[x] >= 0
            rows, x, x_until = rows[deeper], self.right[x[deeper]], self.rank[x[deeper]]
        return first

    def rank_of(self, pairs: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(self.pair_keys, pairs), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[place] == pairs, self.pair_ranks[place], NEVER)

    def longest_matches(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The longest token from the left, again and again, for all words: tokens and the number of their word."""
        if not words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        text = BETWEEN.join(w.decode("latin-1") for w in words)  # the mark is in no token
        found = np.fromiter(itertools.chain.from_iterable(self.match.iter_long(text)), np.int64)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        return found[1::2], np.searchsorted(ends, found[::2], "right")

    def merge(self, word: bytes) -> list[int]:
        """The exact encoding: always the merge of lowest rank, leftmost first."""
        tokens = [self.single[b] for b in word]
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        merges = self.merges
        heap = [(m[0], i, m[1], tokens[i], tokens[i + 1]) for i in range(len(tokens) - 1) if (m := merges.get((tokens[i], tokens[i + 1])))]
        heapq.heapify(heap)
        while heap:
            _, i, made, left, right = heapq.heappop(heap)
            j = after[i]
            if tokens[i] != left or j >= len(tokens) or tokens[j] != right:
                continue
            tokens[i], tokens[j], after[i] = made, -1, after[j]
            if after[j] < len(tokens):
                before[after[j]] = i
            for p, q in ((before[i], i), (i, after[i])):
                if p >= 0 and q < len(tokens) and (m := merges.get((tokens[p], tokens[q]))):
                    heapq.heappush(heap, (m[0], p, m[1], tokens[p], tokens[q]))
        return [t for t in tokens if t >= 0]

    def merge_short(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The exact encoding of many words, one merge of each at a time: tokens and the number of their word."""
        tokens = np.array(self.single)[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        done = []
        while len(tokens):
            rank = np.full(len(tokens), NEVER)
            rank[:-1] = np.where(owner[1:] == owner[:-1], self.rank_of(tokens[:-1] << 32 | tokens[1:]), NEVER)
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            least = np.minimum.reduceat(rank, first)
            size = np.diff(np.append(first, len(tokens)))
            at = np.flatnonzero((rank == np.repeat(least, size)) & (rank < NEVER))
            at = at[np.append(True, owner[at[1:]] != owner[at[:-1]])[:len(at)]]
            tokens[at] = self.made[rank[at]]
            over = np.repeat(least == NEVER, size)
            done.append((tokens[over], owner[over]))
            rest = ~over
            rest[at + 1] = False
            tokens, owner = tokens[rest], owner[rest]
        tokens, owner = (np.concatenate(x) for x in zip(*done, strict=True)) if done else (tokens, owner)
        order = np.argsort(owner, kind="stable")
        return tokens[order], owner[order]

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all words, end to end, and how many each has."""
        flat, owner = self.longest_matches(words)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(flat[inside] << 32 | flat[inside + 1], return_inverse=True)
        wrong = self.first_merge(pairs >> 32, pairs & 0xFFFFFFFF) < NEVER
        failed = np.unique(owner[inside[wrong[which]]])
        right = np.ones(len(words), bool)
        right[failed] = False
        short = np.array([i for i in failed.tolist() if len(words[i]) <= SHORT], np.int64)
        tokens, place = self.merge_short([words[i] for i in short.tolist()])
        parts, owners = [flat[right[owner]], tokens], [owner[right[owner]], short[place]]
        for i in failed.tolist():
            if len(words[i]) > SHORT:
                parts.append(np.array(self.merge(words[i]), np.int64))
                owners.append(np.full(len(parts[-1]), i))
        owner = np.concatenate(owners)
        return np.concatenate(parts)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))

    def _forget(self) -> None:
        self.known, self.tokens = _WordIndex(), np.zeros(0, np.uint32)
        self.start, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self) -> None:
        """Encode the words that were numbered since the last call."""
        new = list(itertools.islice(self.known, len(self.start), None))
        tokens, counts = self.encode_words([w.encode() if isinstance(w, str) else b"" for w in new])
        special = [i for i, w in enumerate(new) if isinstance(w, tuple)]
        if special:
            tokens = np.insert(tokens, (np.cumsum(counts) - counts)[special], [self.special[new[i][0]] for i in special])
            counts[special] = 1
        self.start = np.concatenate([self.start, len(self.tokens) + np.cumsum(counts) - counts])
        self.count = np.concatenate([self.count, counts])
        self.tokens = np.concatenate([self.tokens, tokens.astype(np.uint32)])

    def _words(self, text: str) -> list:
        if self.find_special is None or not self.find_special.search(text):
            return WORDS.findall(text)
        parts = self.find_special.split(text)
        return [w for i, part in enumerate(parts) for w in ([(part,)] if i % 2 else WORDS.findall(part))]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and the n + 1 offsets between texts."""
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        known = self.known
        words = [[known[w] for w in self._words(t)] if t else [] for t in texts]
        self._learn()
        per_text = np.fromiter(map(len, words), np.int64, len(words))
        index = np.fromiter(itertools.chain.from_iterable(words), np.int64, per_text.sum())
        counts = self.count[index]
        ends = np.concatenate([[0], np.cumsum(counts)])
        flat = self.tokens[np.repeat(self.start[index] - ends[:-1], counts) + np.arange(ends[-1])]
        return flat, ends[np.concatenate([[0], np.cumsum(per_text)])]


def codec(spark: SparkSession, path: str) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """Column functions ``encode`` (string to binary ids) and ``decode`` (binary ids to string).

    ``path`` is a vocabulary file that the driver can read; tasks get its content, a few MB.
    """
    with open(path, encoding="utf-8") as file:
        content = file.read()
    spec = spark.sparkContext.broadcast(content)

    # Each task has its own codec: what a worker process kept would add up over stages.
    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = ByteBpe(json.loads(spec.value))
        for piece in chunks((pa.RecordBatch.from_arrays([texts], ["text"]) for texts in batches), "text"):
            ids, offsets = own.encode(piece.column(0).to_pylist())
            buffers = [None, pa.py_buffer((offsets * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]
            yield pa.BinaryArray.from_buffers(pa.binary(), len(offsets) - 1, buffers)
            del ids, offsets, buffers
        del own
        release_memory()

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = token_bytes(json.loads(spec.value))
        text = lambda x: b"".join([table[i] for i in np.frombuffer(x.as_buffer() or b"", "<u4").tolist()]).decode("utf-8", "replace")
        for piece in chunks((pa.RecordBatch.from_arrays([ids], ["ids"]) for ids in batches), "ids"):
            yield pa.array([text(x) for x in piece.column(0)], pa.string())
        del table
        release_memory()

    return encode, decode
