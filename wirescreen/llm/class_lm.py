"""Class-based bigram language model with exchange clustering, and document scores from it."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirescreen.functions.plan import stored
from wirescreen.llm.batches import map_columns, map_rows

# Units of exchange clustering: the most frequent words, the endings of all others, and the end
# of a text.  Every other word then gets the class that fits its neighbours best; only words
# never seen in training keep that of their ending.
OWN, ENDINGS = 767, 256
UNITS, END = OWN + ENDINGS + 1, OWN + ENDINGS
# At most so many words' counts go to every task; the others' counts are joined.
COMMON = 400_000
ADDED = 0.1  # to every word's count
FLUSH = 500_000
NEIGHBOURS = 4_000_000  # words whose neighbours are added up at once
PLACED = 4_096  # words that get their class at once


class EndingUnits(dict):
    """The unit of each ending, a word's last three bytes.  There are far fewer of them than words."""

    def __missing__(self, ending: bytes) -> int:
        unit = OWN + zlib.crc32(ending) % ENDINGS
        if len(self) < FLUSH:  # found at once next time
            self[ending] = unit
        return unit


def units_of(words: list[bytes], own: dict[bytes, int], endings: EndingUnits) -> np.ndarray:
    """The unit of each word: its own if it is frequent, else that of its ending."""
    return np.array([own[w] if w in own else endings[w[-3:]] for w in words], np.int64)


class Numbers(dict):
    """Words in order of appearance."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def words_of(text: bytes | None) -> list[bytes]:
    return text.lower().split() if text else []


def exchange_classes(pairs: np.ndarray, classes: int, sweeps: int = 10) -> np.ndarray:
    """Class of each unit, from counts of neighbouring units (row before column).

    Units start in ``classes`` classes in turn of frequency.  Each is then taken out and put
    where the likelihood of the class bigrams is highest, over and over until none moves.
    The end of a text keeps the last class to itself.
    """
    size = pairs.sum(0) + pairs.sum(1)
    order = [int(u) for u in np.argsort(-size, kind="stable") if u != END and size[u]]
    free = classes - 1
    of = np.zeros(UNITS, np.int64)
    of[order] = np.arange(len(order)) % free
    of[END] = free
    member = np.zeros((UNITS, classes))
    member[np.arange(UNITS), of] = 1
    between = member.T @ pairs @ member
    left, right = pairs.sum(1), pairs.sum(0)
    lefts, rights = left @ member, right @ member
    gain = lambda x: x * np.log(np.maximum(x, 1))
    for _ in range(sweeps):
        moved = 0
        after, before = pairs @ member, (member.T @ pairs).T  # unit x class: next, previous
        for u in order:
            old, own = int(of[u]), pairs[u, u]
            out, into = after[u].copy(), before[u].copy()
            out[old] -= own
            into[old] -= own
            between[old] -= out
            between[:, old] -= into
            between[old, old] -= own
            lefts[old] -= left[u]
            rights[old] -= right[u]
            fit = (gain(between + out) - gain(between)).sum(1) + (gain(between + into[:, None]) - gain(between)).sum(0)
            corner = np.diag(between)
            fit += gain(corner + out + into + own) - gain(corner + out) - gain(corner + into) + gain(corner)
            fit -= gain(lefts + left[u]) - gain(lefts) + gain(rights + right[u]) - gain(rights)
            new = int(fit[:free].argmax())
            between[new] += out
            between[:, new] += into
            between[new, new] += own
            lefts[new] += left[u]
            rights[new] += right[u]
            if new != old:
                moved += 1
                of[u] = new
                member[u, old], member[u, new] = 0, 1
                after[:, old] -= pairs[:, u]
                after[:, new] += pairs[:, u]
                before[:, old] -= pairs[u]
                before[:, new] += pairs[u]
        if not moved:
            break
    return of


@dataclass
class WordClasses:
    """What is known of words before the steps between their classes are counted; see :class:`ClassModel`."""

    vocabulary: DataFrame  # word binary, n long, class int: all training words
    common: dict[bytes, int]  # of the most frequent ones: n times the number of classes, plus class
    endings: np.ndarray  # classes of unseen words, by ending
    documents: int
    classes: int
    prior: float

    def paths(self, docs: DataFrame) -> DataFrame:
        return class_paths(docs, self.vocabulary, self.common, self.endings, self.classes)


@dataclass
class ClassModel:
    words: WordClasses
    steps: np.ndarray  # log10 of the next class's probability, by class
    spread: np.ndarray  # log10 of what a word's count is divided by, by class
    tokens: int
    distinct: int


def transitions(between: np.ndarray, prior: float) -> np.ndarray:
    """log10 of the next class's probability, from counts of neighbouring classes."""
    size = between.sum(0)
    overall = (size + ADDED) / (size + ADDED).sum()
    return np.log10((between + prior * overall) / (between.sum(1, keepdims=True) + prior))


def common_words(vocabulary: DataFrame, most: int = COMMON, value: str = "n") -> dict[bytes, int]:
    """Counts (or another ``value``) of the most frequent words, in order of frequency.

    Words are taken by steps of their count's logarithm, as many whole steps as hold
    ``most`` words together.  So no task has to sort or pass on the whole vocabulary.
    """
    step = F.floor(8 * F.log2("n"))
    sizes = sorted(vocabulary.groupBy(step.alias("step")).count().collect(), reverse=True)  # a few hundred rows
    whole = [s for (s, _), upto in zip(sizes, accumulate(n for _, n in sizes)) if upto <= most]
    if not whole:
        return {}
    top = vocabulary.where(step >= whole[-1]).select("word", "n", F.expr(value).alias("value")).toArrow()
    rows = sorted(zip(top["word"].to_pylist(), top["n"].to_pylist(), top["value"].to_pylist()), key=lambda x: (-x[1], x[0]))
    return {word: x for word, _, x in rows}


def place_words(texts: DataFrame, units: dict[bytes, int], of: np.ndarray, between: np.ndarray, prior: float) -> DataFrame:
    """``(word, n, class)`` of every word without a unit of its own: the class that makes the
    word's neighbours in all texts most likely.

    Tasks send each word's counts of neighbouring classes, added up over many texts; they
    meet sorted by word, so no task holds more than a few thousand words' counts.
    """
    classes, steps = len(between), transitions(between, prior)
    free = classes - 1  # the end of a text has the last class to itself
    fit = np.vstack([steps[:, :free], steps[:free].T])  # by class before, then by class after
    weight = np.log10(between.sum(0)[:free] + ADDED)

    first, edge = len(units), np.full(1, -1, np.int32)  # the last class in a list is that of an end

    def neighbours(part: Iterator[tuple]) -> Iterator[tuple]:
        numbers, line, held, ending_units = Numbers(units), [edge], 0, EndingUnits()

        def added_up() -> tuple:
            rare, found = list(numbers)[first:], np.concatenate(line)
            endings = of[units_of(rare, {}, ending_units)]
            path = np.concatenate([of[:first], endings, of[END:]])[found]
            at = np.flatnonzero(found >= first)
            own = (found[at].astype(np.int64) - first) * 2 * classes
            code, n = np.unique(np.concatenate([own + path[at - 1], own + classes + path[at + 1]]), return_counts=True)
            word, near = np.divmod(code, 2 * classes)
            data, starts = np.stack([near, n], 1).astype(np.uint32), np.searchsorted(word, np.arange(len(rare) + 1)) * 8
            parts = [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)]
            return rare, pa.Array.from_buffers(pa.binary(), len(rare), parts)

        for (text,) in part:
            words = words_of(text)
            line += [np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)), edge]
            held += len(words)
            if held > NEIGHBOURS:
                yield added_up()
                numbers, line, held = Numbers(units), [edge], 0
        if held:
            yield added_up()

    def place(part: Iterator[tuple]) -> Iterator[tuple]:
        words, which, data = [], [], []

        def placed() -> Iterator[tuple]:
            near, n = np.frombuffer(b"".join(data), np.uint32).reshape(-1, 2).T.astype(np.int64)
            row = np.repeat(which, [len(x) // 8 for x in data])
            counts = np.bincount(row * 2 * classes + near, n, len(words) * 2 * classes).reshape(len(words), -1)
            total = counts[:, :classes].sum(1)
            best = (counts @ fit - total[:, None] * weight).argmax(1)
            return zip(words, total.astype(np.int64).tolist(), best.tolist())

        for word, counts in part:
            if not words or word != words[-1]:
                if len(words) == PLACED:
                    yield from placed()
                    words, which, data = [], [], []
                words.append(word)
            which.append(len(words) - 1)
            data.append(counts)
        if words:
            yield from placed()

    near = map_columns(texts, neighbours, "word binary, near binary").repartition("word").sortWithinPartitions("word")
    return map_rows(near, place, "word binary, n long, class int")


def class_paths(docs: DataFrame, vocabulary: DataFrame, common: dict[bytes, int], endings: np.ndarray, classes: int) -> DataFrame:
    """The classes of each text's words, for ``docs`` of a key and a text (binary).

    Result: the key, ``path`` (16-bit classes), ``counts`` (sum of the logs of common words'
    counts), ``places`` of rarer words, and ``known``: ``[index in places, class, n]`` of those
    in the vocabulary.  The tasks know common words; rarer ones leave as rows and meet
    theirs in a join, where no word is frequent enough to weigh.
    """
    key, text = docs.columns

    def rows(part: Iterator[tuple]) -> Iterator[tuple]:
        first = TaskContext.get().partitionId() << 40
        for i, (name, body) in enumerate(part):
            words = words_of(body)
            n, path = np.divmod(np.fromiter(map(common.get, words, repeat(-1)), np.int64, len(words)), classes)
            places = np.flatnonzero(n < 0)
            rare = [words[j] for j in places.tolist()]
            path[places] = [endings[zlib.crc32(w[-3:]) % ENDINGS] for w in rare]
            n[places] = 0
            yield first + i, name, path.astype(np.int16).tobytes(), float(np.log10(n + ADDED).sum()), places.tolist(), rare

    kind = docs.schema[key].dataType.simpleString()
    found = stored(map_rows(docs, rows, f"_row long, `{key}` {kind}, path binary, counts double, places array<int>, rare array<binary>"), "paths")
    rare = found.select("_row", F.posexplode("rare").alias("at", "word")).join(vocabulary, "word")
    known = rare.groupBy("_row").agg(F.collect_list(F.array(F.col("at").cast("long"), F.col("class").cast("long"), "n")).alias("known"))
    return found.drop("rare").join(known, "_row", "left").select(key, "path", "counts", "places", "known")


def full_path(path: bytes, places: list[int], known: list[list[int]] | None) -> np.ndarray:
    """The classes of a text's words, with those that the join has found."""
    classes = np.frombuffer(path, np.int16).astype(np.int64)
    for at, own, _ in known or ():
        classes[places[at]] = own
    return classes


def learn_classes(texts: DataFrame, classes: int, prior: float) -> WordClasses:
    """A class for every word of ``texts``."""

    def count(part: Iterator[tuple]) -> Iterator[tuple]:
        found: Counter[bytes] = Counter()
        for (text,) in part:
            found.update(words_of(text))
            if len(found) > FLUSH:
                yield list(found), list(found.values())
                found = Counter()
        yield list(found), list(found.values())

    counted = map_columns(texts, count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    vocabulary = stored(counted, "vocabulary")
    own = list(common_words(vocabulary).items())[:OWN]
    units = {w: i for i, (w, _) in enumerate(own)}

    def neighbours(part: Iterator[tuple]) -> Iterator[tuple]:
        endings, pairs, edge = EndingUnits(), np.zeros(UNITS * UNITS, np.int64), [END]
        line, held, ended = [edge], 0, False
        while not ended:
            row = next(part, None)
            ended = row is None
            if row:
                words = words_of(row[0])
                line += [units_of(words, units, endings), edge]
                held += len(words) + 1
            if ended or held > 1_000_000:
                codes = np.concatenate(line)
                pairs += np.bincount(codes[:-1] * UNITS + codes[1:], minlength=len(pairs))
                line, held = [edge], 0
        seen = np.flatnonzero(pairs)
        yield seen.astype(np.int32), pairs[seen]

    totals = map_columns(texts, neighbours, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(UNITS * UNITS)  # a row for each pair of units at most
    pairs[totals["pair"].to_numpy()] = totals["n"].to_numpy()
    pairs = pairs.reshape(UNITS, UNITS)
    of = exchange_classes(pairs, classes)
    member = np.zeros((UNITS, classes))
    member[np.arange(UNITS), of] = 1
    between = member.T @ pairs @ member
    kept = texts.sparkSession.createDataFrame([(bytearray(w), n, int(of[i])) for i, (w, n) in enumerate(own)], "word binary, n long, class int")
    vocabulary = stored(kept.unionByName(place_words(texts, units, of, between, prior)), "classes")
    common = common_words(vocabulary, value=f"n * {classes} + class")
    return WordClasses(vocabulary, common, of[OWN:END], int(pairs[:, END].sum()), classes, prior)


def count_steps(words: WordClasses, paths: DataFrame) -> ClassModel:
    """The model whose steps from class to class are those of ``paths``."""
    classes, vocabulary, end = words.classes, words.vocabulary, [words.classes - 1]

    def follow(part: Iterator[tuple]) -> Iterator[tuple]:
        counts, line, held = np.zeros(classes * classes, np.int64), [end], 0
        ended = False
        while not ended:
            row = next(part, None)
            ended = row is None
            if row:
                line += [full_path(*row), end]
                held += len(line[-2]) + 1
            if ended or held > 1_000_000:
                codes = np.concatenate(line).astype(np.int64)
                counts += np.bincount(codes[:-1] * classes + codes[1:], minlength=len(counts))
                line, held = [end], 0
        seen = np.flatnonzero(counts)
        yield from zip(seen.tolist(), counts[seen].tolist())

    totals = map_rows(paths.select("path", "places", "known"), follow, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    between = np.zeros(classes * classes)
    between[totals["pair"].to_numpy()] = totals["n"].to_numpy()
    between = between.reshape(classes, classes)
    sizes, tokens = np.zeros(classes), 0
    for own_class, distinct, n in vocabulary.groupBy("class").agg(F.count("*"), F.sum("n")).collect():
        sizes[own_class] = distinct
        tokens += n
    spread = np.log10(between.sum(0) + ADDED * (sizes + 1))
    return ClassModel(words, transitions(between, words.prior), spread, tokens, int(sizes.sum()))


def train_class_model(docs: DataFrame, text_col: str = "text", classes: int = 100, prior: float = 20.0) -> ClassModel:
    """Learn from all texts of ``docs``: counts and a class of every word, and counts of all
    neighbouring classes.

    The next class's probability mixes its frequency after this class with its overall
    frequency, which weighs as much as ``prior`` observations.  An empty table gives a model that knows no word.
    """
    texts = docs.select(F.col(text_col).cast("binary"))
    words = learn_classes(texts, classes, prior)
    return count_steps(words, words.paths(texts.select(F.lit(0).alias("_key"), text_col)))


def score_documents(docs: DataFrame, model: ClassModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the words and the end: the step from
    class to class times the word's share of its class.  ``base_score`` is that of single
    words.  In both, a word never seen counts as ``ADDED``.  A null text is empty and has
    its end alone.  Rows that repeat are scored each; an empty table gives an empty result.
    """
    texts = docs.select(id_col, F.col(text_col).cast("binary").alias("_text"))
    return _scores(model.words.paths(texts), model)


def train_and_score(
    docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text", classes: int = 100, prior: float = 20.0
) -> DataFrame:
    """:func:`score_documents` for all ``docs``, under the model of those for which ``training`` holds.

    Every text is turned into its words' classes once, for counting and for scoring.
    """
    text = F.col(text_col).cast("binary")
    words = learn_classes(docs.where(training).select(text), classes, prior)
    key = F.struct(F.col(id_col).alias("id"), F.coalesce(training, F.lit(False)).alias("training"))
    paths = stored(words.paths(docs.select(key.alias("_key"), text.alias("_text"))), "class-paths")
    model = count_steps(words, paths.where("_key.training"))
    return _scores(paths.withColumn("_key", F.col("_key.id")), model).withColumnRenamed("_key", id_col)


def _scores(paths: DataFrame, model: ClassModel) -> DataFrame:
    steps, spread, end = model.steps, model.spread, [len(model.steps) - 1]
    documents = model.words.documents
    total, end_known = model.tokens + documents, int(documents > 0)
    base_all = np.log10(total + ADDED * (model.distinct + end_known + 1))
    end_count = np.log10(documents + ADDED)

    def rows(part: Iterator[tuple]) -> Iterator[tuple]:
        for key, path, counts, places, known in part:
            own = full_path(path, places, known)
            if known:
                counts += float(np.log10(np.array([n for _, _, n in known]) / ADDED + 1).sum())
            whole, n = np.concatenate([end, own, end]), len(own) + 1
            score = steps[whole[:-1], whole[1:]].sum() + counts - spread[own].sum()
            yield key, n, n - 1 - len(places) + len(known or ()) + end_known, total, float(counts + end_count - n * base_all), float(score)

    name = paths.columns[0]
    kind = paths.schema[name].dataType.simpleString()
    return map_rows(
        paths, rows, f"`{name}` {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
