"""Ranked lexical search by sequential reads of impact-sorted term lists (no random access)."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wirescreen.functions.plan import stored
from wirescreen.llm.batches import map_rows

# Terms are runs of ASCII letters, digits and all characters beyond ASCII; A-Z are lower-cased.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
# Queries answered in one pass over the documents, and documents whose term lists are held at once.
QUERIES, DOCUMENTS = 1_000, 8_192
FIRST_READ = 64  # entries of each list that are read first; each further read is four times as long


def terms_of(text: bytes | None) -> list[bytes]:
    return text.translate(TERM_BYTES).split() if text else []


def resolve_top(lists: list[tuple[np.ndarray, np.ndarray]], size: int, k: int, floor: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The documents (0 to ``size`` - 1) that can be among the ``k`` best, and their scores.

    Each list holds a term's documents and what it adds to their scores, in falling order.
    Lists are only read from the front.  What is read of a document is its lowest possible
    score; with the next entry of every list that hasn't shown it, it is the highest.
    A document leaves once its highest score is below ``floor`` or below the ``k`` th
    lowest.  Lists are read on until no document left is missing in a list that goes on, so
    scores are final and equal ones all stay.
    """
    low, unseen = np.zeros(size, np.int64), np.ones((len(lists), size), bool)
    read, bound = np.zeros(len(lists), np.int64), np.array([s[0] if len(s) else 0 for _, s in lists], np.int64)
    left, wanted, step = np.arange(size), np.flatnonzero(bound), FIRST_READ
    while len(wanted):
        for i in wanted.tolist():
            found, adds = lists[i]
            upto = read[i] + step
            low[found[read[i] : upto]] += adds[read[i] : upto]
            unseen[i, found[read[i] : upto]] = False
            read[i], bound[i] = upto, adds[upto] if upto < len(adds) else 0
        step *= 4
        if len(left) > k:
            floor = max(floor, int(np.partition(low[left], -k)[-k]))
        open_ = np.flatnonzero(bound)
        high = low[left] + bound[open_] @ unseen[np.ix_(open_, left)]
        left = left[high >= floor]
        wanted = open_[unseen[np.ix_(open_, left)].any(1)]
    left = left[low[left] >= floor]
    return left, low[left]


def term_counts(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """``(id, n_terms, terms, counts)``: all terms of a text, and those of ``number`` with
    their occurrences, as 32-bit integers."""
    key, text = docs.columns

    def rows(part: Iterator[tuple]) -> Iterator[tuple]:
        for name, body in part:
            terms = terms_of(body)
            if terms:
                own = Counter(filter(number.__contains__, terms))
                yield name, len(terms), np.array([number[t] for t in own], "<i4").tobytes(), np.array([*own.values()], "<i4").tobytes()

    kind = docs.schema[key].dataType.simpleString()
    return map_rows(docs, rows, f"`{key}` {kind}, n_terms long, terms binary, counts binary")


def _search_block(docs: DataFrame, queries: list[tuple[int, list[bytes]]], k: int) -> DataFrame:
    """``(query, id, score)``: each partition's ``k`` best documents per query."""
    number = {t: i for i, t in enumerate(sorted({t for _, terms in queries for t in terms}))}
    own = [(q, *np.unique([number[t] for t in terms], return_counts=True)) for q, terms in queries if terms]
    counted = stored(term_counts(docs, number), "term-counts")
    holding, total = counted.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()

    def frequencies(part: Iterator[tuple]) -> Iterator[tuple]:
        found = np.zeros(len(number), np.int64)
        for (terms,) in part:
            found[np.frombuffer(terms, "<i4")] += 1
        yield from ((i, n) for i, n in enumerate(found.tolist()) if n)

    held = map_rows(counted.select("terms"), frequencies, "term int, n long").groupBy("term").agg(F.sum("n")).collect()  # a row per query term
    weight = np.zeros(len(number), np.int64)
    for term, n in held:
        weight[term] = math.floor(1000 * math.log((2 * holding + 2) / (2 * n + 1)))

    def best(part: Iterator[tuple]) -> Iterator[tuple]:
        tops: dict[int, list[tuple]] = {q: [] for q, _, _ in own}
        ended = False
        while not ended:
            group = list(islice(part, DOCUMENTS))
            ended = len(group) < DOCUMENTS
            if not group:
                break
            group.sort(key=lambda row: (row[0] is None, row[0]))
            terms, counts = (np.frombuffer(b"".join(row[i] for row in group), "<i4").astype(np.int64) for i in (2, 3))
            at = np.repeat(np.arange(len(group)), [len(row[2]) // 4 for row in group])
            longer = 25 + 75 * np.array([row[1] for row in group], np.int64) * holding // total
            adds = weight[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * longer[at]))
            order = np.lexsort((-adds, terms))
            at, adds, ends = at[order], adds[order], np.searchsorted(terms[order], np.arange(len(number) + 1))
            for q, which, times in own:
                lists = [(at[ends[t] : ends[t + 1]], adds[ends[t] : ends[t + 1]] * n) for t, n in zip(which.tolist(), times.tolist())]
                known = tops[q]
                found, scores = resolve_top(lists, len(group), k, known[-1][0] if len(known) == k else 1)
                known += [(s, group[i][0]) for s, i in zip(scores.tolist(), found.tolist())]
                known.sort(key=lambda x: (-x[0], x[1] is None, x[1]))
                del known[k:]
        yield from ((q, name, score) for q, top in tops.items() for score, name in top)

    key = docs.columns[0]
    return map_rows(counted, best, f"_query long, `{key}` {docs.schema[key].dataType.simpleString()}, score long")


def lexical_search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """The ``k`` documents of ``docs`` that match each row of ``queries`` best:
    ``(query, rank, id, score)``, fewer if fewer match.

    A term weighs the more, the fewer documents hold it; its occurrences count less and
    less, and less in documents that are long for the corpus.  Terms that a query repeats
    count each time.  Scores are integers, so they are the same however the documents are
    divided; equal scores rank by ascending id, null last.

    Every task builds the impact-sorted lists of the query terms for blocks of its documents and
    resolves them with :func:`resolve_top`; only its best few leave.  Queries are taken in
    blocks of about ``QUERIES``, so what each task knows has a bound.

    Null and empty texts match nothing.  Rows that repeat an id are ranked each, repeated
    queries answered each.  An empty table on either side gives an empty result.
    """
    body = F.col(query_text_col).cast("binary").alias("_body")
    asked = stored(queries.select(F.col(query_col), body, F.monotonically_increasing_id().alias("_query")), "queries")
    blocks = max(1, -(-asked.count() // QUERIES))
    texts = docs.select(F.col(id_col), F.col(text_col).cast("binary").alias("_text"))
    found = []
    for block in range(blocks):
        mine = asked.where(F.pmod(F.xxhash64("_query"), F.lit(blocks)) == block).select("_query", "_body").collect()
        found.append(_search_block(texts, [(q, terms_of(text)) for q, text in mine], k))
    place = F.row_number().over(Window.partitionBy("_query").orderBy(F.desc("score"), F.col(id_col).asc_nulls_last()))
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", place).where(F.col("rank") <= k)
    names = asked.select(F.col("_query"), F.col(query_col).alias("_name"))
    return ranked.join(names, "_query").select(F.col("_name").alias(query_col), "rank", id_col, "score")
