"""Spelling variants of a corpus's words, found with a two-way FM-index that allows one error."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirescreen.functions.joins import broadcast_if_small
from wirescreen.functions.plan import stored
from wirescreen.llm.batches import map_rows

RUN = re.compile("[A-Za-zÀ-ÿ]+")
FLUSH = 500_000  # distinct words that a task counts before it passes them on
WORDS = 30_000  # words of one index
QUERIES = 4_096  # words searched at once


class WordIndex:
    """FM-index of a vocabulary in which every word ends at a delimiter of its own.

    Suffixes that begin with the same letters are neighbours in suffix order, so a set of
    them is an interval of ranks.  :meth:`extend` puts a letter before them.
    """

    def __init__(self, words: list[str]):
        self.words = words
        sizes = np.array([len(w) for w in words], np.int64)
        text = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        self.letters = np.unique(text)
        ends = (sizes + 1).cumsum() - 1
        codes = np.zeros(len(text) + len(words), np.int64)
        inner = np.ones(len(codes), bool)
        inner[ends] = False
        codes[inner] = np.searchsorted(self.letters, text) + 1  # 0 is the delimiter
        rank = codes + len(words)
        rank[ends] = np.arange(len(words))
        order, step = np.argsort(rank, kind="stable"), 1
        while True:  # sort by twice as many letters each time
            after = np.zeros(len(rank), np.int64)
            after[:-step] = rank[step:] + 1
            order = np.lexsort((after, rank))
            new = np.concatenate([[0], ((np.diff(rank[order]) != 0) | (np.diff(after[order]) != 0)).cumsum()])
            rank[order] = new
            if new[-1] == len(new) - 1:
                break
            step = min(2 * step, len(rank) - 1)
        before = codes[order - 1]  # the letter before each suffix; 0 where a word begins
        self.size = len(order)
        self.places = np.sort(before * (self.size + 1) + np.arange(self.size))
        self.first = np.searchsorted(self.places, np.arange(len(self.letters) + 2) * (self.size + 1))
        self.starts = np.searchsorted(ends, order[before == 0])  # the word of each whole-word suffix, in order

    def extend(self, letter: np.ndarray | int, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes made of ``letter`` and one of the suffixes from ``low`` to ``high`` (excluded)."""
        key = letter * (self.size + 1)
        return np.searchsorted(self.places, key + low), np.searchsorted(self.places, key + high)

    def whole(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which intervals hold a whole word, and that word's number."""
        a, b = self.extend(0, low, high)
        hit = np.flatnonzero(b > a)
        return hit, self.starts[a[hit]]

    def near(self, asked: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs ``(place in asked, word)`` that differ by one letter inserted, deleted or
        replaced in the first half of the asked word, the middle letter included.

        The second half is matched exactly, from its end.  From there on the search goes on
        exactly and, at each letter, also with every possible error; after one error only exact.
        """
        sizes = np.array([len(w) for w in asked], np.int64)
        text = np.frombuffer("".join(asked).encode("utf-32-le"), "<u4").astype(np.int64)
        code = np.searchsorted(self.letters, text)
        known = np.append(self.letters, -1)[code] == text
        code, ends = np.where(known, code + 1, len(self.letters) + 1), sizes.cumsum()
        query, low = np.arange(len(asked)), np.zeros(len(asked), np.int64)
        high = np.full(len(asked), len(self.words), np.int64)
        none = np.zeros(0, np.int64)
        wrong, pairs = (none, none, none), []
        for done in range(int(sizes.max(initial=0)) + 1):
            free = done >= sizes[query] // 2
            at, a, b = query[free], low[free], high[free]
            replaced, inserted = [], []
            left = done < sizes[at]
            next_letter = np.where(left, code[ends[at] - 1 - np.where(left, done, 0)], 0)
            for letter in range(1, len(self.letters) + 1) if len(at) else ():
                lo, hi = self.extend(letter, a, b)
                some = hi > lo
                inserted.append((at[some], lo[some], hi[some]))
                some &= left & (next_letter != letter)
                replaced.append((at[some], lo[some], hi[some]))
            wrong = tuple(np.concatenate(x) for x in zip(wrong, *inserted))
            finished = sizes[wrong[0]] == done
            hit, word = self.whole(wrong[1][finished], wrong[2][finished])
            pairs.append((wrong[0][finished][hit], word))
            wrong = self._step(code, ends, done, *(x[~finished] for x in wrong))
            deleted = (at[left], a[left], b[left])
            wrong = tuple(np.concatenate(x) for x in zip(wrong, deleted, *replaced))
            more = sizes[query] > done
            query, low, high = self._step(code, ends, done, query[more], low[more], high[more])
            if not len(query) and not len(wrong[0]):
                break
        return tuple(np.concatenate(x) for x in zip(*pairs)) if pairs else (none, none)

    def _step(self, code, ends, done, query, low, high):
        """Put each query's next letter before its suffixes; queries without any left go."""
        low, high = self.extend(code[ends[query] - 1 - done], low, high)
        some = high > low
        return query[some], low[some], high[some]


def word_counts(docs: DataFrame, min_length: int = 5, min_count: int = 3, text_col: str = "text") -> DataFrame:
    """``(word, n)``: how often each run of Latin letters occurs in all texts of ``docs``.

    Only A-Z are lower-cased.  Words of fewer than ``min_length`` letters or ``min_count``
    occurrences are left out.  Repeated rows count each; null and empty texts and an empty table
    have no words.
    """

    def rows(part: Iterator[tuple]) -> Iterator[tuple]:
        counts: Counter[str] = Counter()
        for (text,) in part:
            counts.update(x for x in RUN.findall((text or b"").lower().decode("utf-8", "replace")) if len(x) >= min_length)
            if len(counts) > FLUSH:
                yield from counts.items()
                counts = Counter()
        yield from counts.items()

    texts = docs.select(F.col(text_col).cast("binary"))
    return map_rows(texts, rows, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``(word, near)`` for all words of ``vocabulary`` that differ by one letter inserted,
    deleted or replaced; words have at least five letters.

    One half of a word is free of the error.  So near words share their last two letters or their first
    two, and each is looked up once as it is and once backwards, among the words with the
    same ending.  Endings are dealt over indexes of about ``WORDS`` words; one that is too common
    for an index has several, and its words are looked up in each.
    """
    size = vocabulary.count()
    shards = -(-2 * size // WORDS) or 1
    both = F.array(F.struct(F.lit(False).alias("back"), F.col("word").alias("text")), F.struct(F.lit(True).alias("back"), F.reverse("word").alias("text")))
    ways = vocabulary.select(F.inline(both)).withColumn("ending", F.right("text", F.lit(2)))
    parts = ways.groupBy("back", "ending").agg(F.ceil(F.count("*") / WORDS).cast("int").alias("parts"))
    ways = ways.join(broadcast_if_small(parts), ["back", "ending"]).withColumn("own", F.pmod(F.xxhash64("text"), F.col("parts")).cast("int"))
    placed = ways.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    shard = F.pmod(F.xxhash64("ending", "part"), F.lit(shards))
    placed = placed.select("back", shard.alias("shard"), "text", (F.col("part") == F.col("own")).alias("indexed"))
    placed = placed.repartition("back", "shard").sortWithinPartitions("back", "shard")

    def rows(part: Iterator[tuple]) -> Iterator[tuple]:
        group, members = None, []
        for back, number, text, indexed in part:
            if (back, number) != group:
                yield from pairs(group, members)
                group, members = (back, number), []
            members.append((text, indexed))
        yield from pairs(group, members)

    def pairs(group: tuple | None, members: list[tuple]) -> Iterator[tuple]:
        words = [text for text, indexed in members if indexed]
        if len(members) < 2 or not words:
            return
        index, turn = WordIndex(words), -1 if group[0] else 1
        for start in range(0, len(members), QUERIES):
            asked = [text for text, _ in members[start : start + QUERIES]]
            place, word = index.near(asked)
            for code in np.unique(place * len(words) + word).tolist():
                a, b = divmod(code, len(words))
                yield asked[a][::turn], words[b][::turn]

    return map_rows(placed, rows, "word string, near string").distinct()


def spelling_variants(vocabulary: DataFrame, ratio: float = 2.0) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for a ``vocabulary`` of ``(word, n)``.

    ``n_near`` counts the words one letter away.  ``form`` is the most frequent of them (the
    smallest in code point order among equals), if it is at least ``ratio`` times as frequent as the
    word.  ``root`` is where following forms ends; a word without a form is its own.

    Words are distinct and have five letters or more.  An empty vocabulary gives an empty result.
    """
    vocabulary = stored(vocabulary, "spellings")
    known = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    # In the order of code points, which is that of UTF-8, the smaller word wins a tie.
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(vocabulary).join(known, "near").groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    enough = -F.col("best.less") >= F.lit(ratio) * F.col("n")
    forms = stored(
        vocabulary.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(enough, F.col("best.near")).alias("form"), F.when(enough, -F.col("best.less")).alias("form_n"),
        ),
        "forms",
    )
    # Every step of a chain is more frequent, so there is no circle; each round doubles the steps taken.
    roots = forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        following = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(following, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return forms.join(roots.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
