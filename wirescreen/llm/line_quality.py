"""Document quality from word statistics and from lines that many documents share."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wirescreen.functions.plan import stored
from wirescreen.llm.batches import map_rows

SYMBOLS = re.compile(rb"[#*$%&|<>]")
LONG_LINE = 8  # words; such a line does not recur by chance


def line_hash(line: bytes) -> int:
    """Hash (signed) of a line's lower-cased words; zero for a line without words.

    The lowest bit says whether the line has ``LONG_LINE`` words or more.
    """
    words = line.lower().split()
    return (xxh64_intdigest(b" ".join(words)) - (1 << 63)) & ~1 | (len(words) >= LONG_LINE) if words else 0


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words that lie in a ``width``-word window found at least twice, the first included."""
    windows = list(zip(*(words[i:] for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, end = Counter(windows), 0, 0
    for i, w in enumerate(windows):
        if counts[w] > 1:
            covered += i + width - max(i, end)
            end = i + width
    return covered


def text_measures(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, lines equal to an earlier one, repeated words."""
    words = text.split()
    chars = sum(map(len, words)) if text.isascii() else len(b"".join(words).decode("utf-8", "replace"))
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return len(words), chars, len(SYMBOLS.findall(text)), len(lines) - len(set(lines)), repeated_words(words)


def document_lines(text: bytes) -> Counter[int]:
    """The words that each distinct line (by :func:`line_hash`) takes up in a text."""
    found: Counter[int] = Counter()
    for line in text.split(b"\n"):
        if key := line_hash(line):
            found[key] += len(line.split())
    return found


def _frequent_lines(docs: DataFrame, host_col: str, text_col: str, id_col: str, max_documents: int, max_share: float) -> tuple[DataFrame, DataFrame]:
    """``(id, host, body, measures)`` of every document, and ``(host, body, key, words)`` of every line to
    remove.  ``body`` is a hash of the text; documents of one host and body have the same lines."""

    def measure(part: Iterator[tuple]) -> Iterator[tuple]:
        for key, host, text, body in part:
            # The key 0, in every document once, counts the host's documents.
            lines = {0: 0} | document_lines(text) if host is not None and text is not None else {}
            yield key, host, body, *text_measures(text or b""), [*lines], [*lines.values()]

    text = F.col(text_col).cast("binary")
    source = docs.select(F.col(id_col), F.col(host_col).cast("string").alias("host"), text.alias("text"), F.xxhash64(text).alias("body"))
    kind = docs.schema[id_col].dataType.simpleString()
    measured = stored(
        map_rows(
            source, measure,
            f"`{id_col}` {kind}, host string, body long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, keys array<long>, words array<int>",
        ),
        "line-measures",
    )
    lines = measured.select("host", "body", F.inline(F.arrays_zip("keys", "words"))).withColumnRenamed("keys", "key")
    lines = stored(lines.groupBy("host", "body", "key").agg(F.max("words").alias("words")), "document-lines")
    counts = stored(lines.groupBy("host", "key").agg(F.count("*").alias("n")).where((F.col("n") > max_documents) | (F.col("key") == 0)), "lines")
    totals = counts.where(F.col("key") == 0).select("host", F.col("n").alias("total"))
    common, long_line = F.col("n") > F.lit(max_share) * F.col("total"), F.col("key").bitwiseAND(F.lit(1)) == 1
    often = counts.where((F.col("key") != 0) & (F.col("n") > max_documents)).join(totals, "host").where(common | long_line)
    return measured.drop("keys", "words"), lines.join(stored(often.select("host", "key"), "removed-lines"), ["host", "key"])


def line_frequency_filter(
    docs: DataFrame,
    id_col: str = "doc_id",
    host_col: str = "source",
    text_col: str = "text",
    max_documents: int = 20,
    max_share: float = 0.05,
    min_words: int = 50,
    max_repeated: float = 0.5,
    min_left: float = 0.5,
) -> DataFrame:
    """Measures and verdict per document; :func:`drop_frequent_lines` gives the cleaned texts.

    Lines are hashed without regard to case and spacing, and the distinct documents
    that hold each are counted per host; copies of one text are one document.  Lines in
    more than ``max_documents`` documents are removed; short ones, which may recur by chance,
    only if these are also more than ``max_share`` of the host's.  A document that keeps less than ``min_left`` of its words, or
    fails on its own words (fewer than ``min_words``, or more than ``max_repeated`` of
    them in repeated windows), gets ``kept`` false.

    Texts are read once, and stay where they are: only measures and the lines' hashes with
    their numbers of words meet.

    Result: id, ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``,
    ``base_failed``, ``kept`` and ``words_left``.  A null text counts as empty.  Documents of a
    null host share no lines.  Rows that repeat are judged alike, each with a row of its own.  An empty table gives an
    empty result.
    """
    measured, removed = _frequent_lines(docs, host_col, text_col, id_col, max_documents, max_share)
    gone = removed.groupBy("host", "body").agg(F.sum("words").alias("gone"))
    n, left = F.col("n_words"), F.col("n_words") - F.coalesce("gone", F.lit(0))
    failed = (n < min_words) | (F.col("n_repeat_words") > F.lit(max_repeated) * n)
    return measured.join(gone, ["host", "body"], "left").select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (left >= F.lit(min_left) * n)).alias("kept"), left.alias("words_left"),
    )


def drop_frequent_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    host_col: str = "source",
    text_col: str = "text",
    max_documents: int = 20,
    max_share: float = 0.05,
) -> DataFrame:
    """``(id, text)``: every document without the lines that :func:`line_frequency_filter` removes.

    A null text stays null.
    """
    _, removed = _frequent_lines(docs, host_col, text_col, id_col, max_documents, max_share)
    removed = removed.groupBy(F.col("host").alias("_of_host"), F.col("body").alias("_of_body")).agg(F.collect_list("key").alias("_keys"))
    text = F.col(text_col).cast("binary")
    known = docs.select(F.col(id_col), F.col(host_col).cast("string").alias("_host"), text.alias("_text"), F.xxhash64(text).alias("_body")).join(
        removed, (F.col("_host") == F.col("_of_host")) & (F.col("_body") == F.col("_of_body")), "left"
    )

    def clean(part: Iterator[tuple]) -> Iterator[tuple]:
        for key, text, keys in part:
            if keys:
                drop = set(keys)
                text = b"\n".join([x for x in text.split(b"\n") if line_hash(x) not in drop])
            yield key, None if text is None else text.decode("utf-8", "replace")

    return map_rows(known.select(id_col, "_text", "_keys"), clean, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, text string")
