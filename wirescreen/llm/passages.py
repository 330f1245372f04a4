"""Passages that recur in a corpus, located with automata of repeated phrases and taken out."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wirescreen.llm.batches import map_rows

PHRASE = 8  # words
PART_BYTES = 4 << 20  # of text that meets one automaton
# For an automaton each word is one letter from this range, which has no surrogates.
FIRST_LETTER, LETTERS = 0x100, 0xD700
MIX = np.uint64(0x9E3779B97F4A7C15)
MARKS = 1 << 22  # a table that tells most windows apart from repeated ones before their keys are compared
KEY = np.dtype([("a", "<u8"), ("b", "<u4")])
# Rows that travel to a part, in the order in which its task reads them.
PHRASES, COPIES, REPEATED, TEXTS = range(4)
NOBODY = -1  # owns the windows of copied texts, whose parts need no answer


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, words), "<u8", len(words))


class Powers:
    """Powers of an odd number and of its inverse modulo 2**64, as many as were needed so far."""

    def __init__(self, base: int):
        self.steps = np.array([base, pow(base, -1, 1 << 64)], "<u8")[:, None]
        self.known = np.ones((2, 1), "<u8")

    def upto(self, n: int) -> np.ndarray:
        if self.known.shape[1] < n:
            self.known = np.multiply.accumulate(np.hstack([np.ones((2, 1), "<u8"), np.repeat(self.steps, 2 * n, 1)]), axis=1)
        return self.known[:, :n]


POWERS = [Powers(0x9E3779B97F4A7C15), Powers(0xC2B2AE3D27D4EB4F)]


def sequence_hashes(words: np.ndarray, length: int, powers: Powers) -> np.ndarray:
    """A hash of every ``length`` consecutive words, from the words' own hashes.

    It is a polynomial in the base, taken from running sums modulo 2**64.
    """
    up, down = powers.upto(len(words))
    sums = np.concatenate([np.zeros(1, "<u8"), (words * up).cumsum(dtype="<u8")])
    return (sums[length:] - sums[:-length]) * down[: len(words) - length + 1]


def window_keys(words: np.ndarray, window: int) -> np.ndarray:
    """96-bit keys of all windows, equal for equal windows."""
    keys = np.empty(len(words) - window + 1, KEY)
    keys["a"] = sequence_hashes(words, window, POWERS[0])
    keys["b"] = sequence_hashes(words ^ (words >> np.uint64(29)) * MIX, window, POWERS[1]) >> np.uint64(32)
    return keys


def in_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``keys``, and which of them then equal the one before."""
    order = np.lexsort((keys["b"], keys["a"]))
    a, b = keys["a"][order], keys["b"][order]
    return order, np.concatenate([np.zeros(min(1, len(a)), bool), (a[1:] == a[:-1]) & (b[1:] == b[:-1])])


class KnownKeys:
    """Keys that many others are looked up among.

    What a lookup needs of all of them is worked out here once, so its cost follows from the keys looked up.
    """

    def __init__(self, keys: np.ndarray):
        order, again = in_order(keys)
        keys = keys[order[~again]]
        self.a, self.b = keys["a"].copy(), keys["b"].copy()  # each in one piece, as a search needs it
        self.most = int(np.unique(self.a, return_counts=True)[1].max(initial=0))  # keys that begin alike
        self.marked = np.zeros(MARKS, bool)
        self.marked[self.a % np.uint64(MARKS)] = True

    def __len__(self) -> int:
        return len(self.a)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Which of ``keys`` are known."""
        hit, a, b = np.zeros(len(keys), bool), keys["a"].copy(), keys["b"]
        first = np.searchsorted(self.a, a)
        for step in range(self.most):
            at = np.minimum(first + step, len(self) - 1)
            hit |= (self.a[at] == a) & (self.b[at] == b)
        return hit


def window_phrases(words: np.ndarray, window: int) -> np.ndarray:
    """Where each window's phrase begins: of its phrases, the first with the lowest hash.

    So equal windows have the same phrase, and neighbours mostly share one.
    """
    hashes = sequence_hashes(words, PHRASE, POWERS[1])
    return np.lib.stride_tricks.sliding_window_view(hashes, window - PHRASE + 1).argmin(1) + np.arange(len(words) - window + 1)


def letters_of(words: np.ndarray) -> str:
    return (words % np.uint64(LETTERS - FIRST_LETTER) + np.uint64(FIRST_LETTER)).astype("<u2").tobytes().decode("utf-16-le")


def covered(starts: np.ndarray, words: int, window: int) -> np.ndarray:
    """Which words lie in a window that begins at one of ``starts``."""
    edge = np.zeros(words + 1, np.int64)
    edge[starts] += 1
    edge[starts + window] -= 1
    return edge[:-1].cumsum() > 0


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35) -> DataFrame:
    """``(id, n_words, n_removed, text)``: every document without the words that lie in a
    repeated window, joined by one space.

    A window is ``window`` consecutive words of a document, and repeated if the same words also
    begin anywhere else in ``docs``, the same document included.

    Every window is known by one of its phrases.  Phrases are counted over the corpus, and those found at
    least twice make the automata: documents are dealt to parts, and each part has an automaton of the
    repeated phrases that occur in it.  All documents stream through the automaton of
    their part, which locates every occurrence.  Windows around these places are then compared as
    a whole, so a shared phrase alone removes nothing.  Of identical texts only one is
    searched; all their windows repeat.  A phrase in very many documents is one row per part, a window
    two keys.

    Null and empty texts have no words.  Repeated rows are copies of each other; rows
    without an id are treated like others.  An empty table gives an empty result.
    """
    if window < PHRASE:
        raise ValueError(f"a window has at least {PHRASE} words")
    text = F.col(text_col).cast("binary")
    size = docs.agg(F.sum(F.length(text))).first()[0] or 0
    parts = size // PART_BYTES + 1
    own = F.xxhash64(F.col(id_col), F.md5(text))
    texts = docs.select(
        F.pmod(own, F.lit(parts)).cast("int").alias("part"), F.lit(TEXTS).alias("kind"), own.alias("row"),
        F.unhex(F.md5(text)).alias("key"), F.col(id_col).alias("name"), text.alias("text"),
    )
    kind = docs.schema[id_col].dataType.simpleString()

    def to_parts(*rows: DataFrame) -> DataFrame:
        met = texts
        for extra in rows:
            met = met.unionByName(extra, allowMissingColumns=True)
        return met.repartitionById(parts, F.col("part")).sortWithinPartitions("part", "kind").select("part", "kind", "row", "key", "name", "text")

    def phrases(part: Iterator[tuple]) -> Iterator[tuple]:
        for number, body in part:
            words = (body or b"").split()
            if len(words) >= window:
                found = word_hashes(words)
                line = letters_of(found)
                yield from ((line[i : i + PHRASE], number) for i in np.unique(window_phrases(found, window)).tolist())

    def repeated(rows: DataFrame, kind: int) -> DataFrame:
        """One row per part and key of the keys that occur at least twice."""
        found = rows.groupBy("key").agg(F.count("*").alias("n"), F.collect_set("part").alias("parts"), F.min("row").alias("row"))
        return found.where(F.col("n") > 1).select(F.explode("parts").alias("part"), F.lit(kind).alias("kind"), "row", "key")

    spoken = map_rows(texts.select("part", "text"), phrases, "key string, part int")
    again = repeated(spoken.select("part", F.lit(0).cast("long").alias("row"), F.col("key").cast("binary").alias("key")), PHRASES)
    copies = repeated(texts.select("part", "row", "key"), COPIES)

    def locate(part: Iterator[tuple]) -> Iterator[tuple]:
        at, automaton, copied, found = None, None, {}, {}

        def sent() -> Iterator[tuple]:
            """Each window twice at most, with those of the same bucket in one row."""
            for owner, keys in found.items():
                keys = np.concatenate(keys)
                order, again = in_order(keys)
                again[1:] &= again[:-1]
                keys = keys[order[~again]]
                bucket = (keys["a"] % np.uint64(parts)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                keys, (buckets, starts) = keys[order], np.unique(bucket[order], return_index=True)
                yield from ((b, owner, x.tobytes()) for b, x in zip(buckets.tolist(), np.split(keys, starts[1:])))

        for number, what, row, key, _, body in part:
            if number != at:
                yield from sent()
                at, automaton, copied, found = number, ahocorasick.Automaton(ahocorasick.STORE_LENGTH), {}, {}
            if what == PHRASES:
                automaton.add_word(key.decode())
            elif what == COPIES:
                copied[key] = row
            elif len(automaton) and copied.get(key, row) == row:
                words = (body or b"").split()
                if len(words) < window:
                    continue
                if automaton.kind != ahocorasick.AHOCORASICK:
                    automaton.make_automaton()
                own = word_hashes(words)
                heard = [end - PHRASE + 1 for end, _ in automaton.iter(letters_of(own))]
                if not heard:
                    continue
                places = np.zeros(len(words), bool)
                places[heard] = True
                starts = np.flatnonzero(places[window_phrases(own, window)])
                if len(starts):
                    keys = window_keys(own, window)[starts]
                    if key in copied:
                        found.setdefault(NOBODY, []).extend([keys, keys])
                    else:
                        found.setdefault(number, []).append(keys)
        yield from sent()

    def compare(part: Iterator[tuple]) -> Iterator[tuple]:
        for _, rows in groupby(part, key=lambda row: row[0]):
            owners, packed = zip(*((owner, keys) for _, owner, keys in rows))
            keys = np.frombuffer(b"".join(packed), KEY)
            order, again = in_order(keys)
            again[:-1] |= again[1:].copy()
            repeats = np.zeros(len(keys), bool)
            repeats[order[again]] = True
            ends = np.cumsum([len(x) // KEY.itemsize for x in packed])[:-1]
            for owner, own, some in zip(owners, np.split(keys, ends), np.split(repeats, ends)):
                if owner != NOBODY and some.any():
                    yield owner, own[some].tobytes()

    located = map_rows(to_parts(again, copies), locate, "bucket int, part int, key binary")
    located = located.repartitionById(parts, F.col("bucket")).sortWithinPartitions("bucket")
    windows = map_rows(located, compare, "part int, key binary").withColumn("kind", F.lit(REPEATED))

    def clean(part: Iterator[tuple]) -> Iterator[tuple]:
        at, keys, known, copied = None, [], None, set()
        for number, what, _, key, name, body in part:
            if number != at:
                at, keys, known, copied = number, [], None, set()
            if what != TEXTS:
                copied.add(key) if what == COPIES else keys.append(key)
                continue
            if known is None:
                known, keys = KnownKeys(np.frombuffer(b"".join(keys), KEY)), []
            words, removed = (body or b"").split(), 0
            if len(words) >= window and key in copied:
                words, removed = [], len(words)
            elif len(words) >= window and len(known):
                own = word_hashes(words)
                starts = np.flatnonzero(known.marked[sequence_hashes(own, window, POWERS[0]) % np.uint64(MARKS)])
                if len(starts):
                    starts = starts[known.holds(window_keys(own, window)[starts])]
                if len(starts):
                    gone = covered(starts, len(words), window)
                    removed, words = int(gone.sum()), [w for w, out in zip(words, gone.tolist()) if not out]
            yield name, len(words) + removed, removed, b" ".join(words).decode("utf-8", "replace")

    return map_rows(to_parts(windows, copies), clean, f"`{id_col}` {kind}, n_words long, n_removed long, text string")
