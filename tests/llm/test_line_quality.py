"""Lines that a large host repeats in a small share of its documents, made up for the test."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from wirescreen.llm.line_quality import drop_frequent_lines, line_frequency_filter

NOTICE = "Subscribe to our weekly letter and never miss an offer again"


def test_long_lines_go_by_their_count_and_short_ones_by_their_share(spark):
    own = lambda i: " ".join(f"w{i}x{j}" for j in range(60))
    rows = [(i, own(i) + (f"\n{NOTICE}\nRead more" if i < 30 else ""), "news") for i in range(1_000)]
    rows += [(2_000, "\n".join([*[NOTICE] * 6, own(2_000)[:60]]), "news")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    texts = {r.doc_id: r.text for r in drop_frequent_lines(docs).collect()}
    kept = {r.doc_id: r.kept for r in line_frequency_filter(docs).collect()}
    assert texts[0] == own(0) + "\nRead more" and kept[0]
    assert texts[500] == own(500) and kept[500]
    assert NOTICE not in texts[2_000] and not kept[2_000]


def test_verdicts_match_plain_counting(spark):
    """Hosts with shared lines, copies, nulls and blank lines, made up for the test."""
    rng = random.Random(4)
    shared = ["Read more", "read  MORE ", NOTICE, "one two three four five six seven eight", "x", "", " \t"]
    rows = [
        (i, "\n".join(rng.choice(shared + [" ".join(f"w{rng.randrange(99)}" for _ in range(rng.randrange(30)))]) for _ in range(rng.randrange(9))), rng.choice("aaab"))
        for i in range(400)
    ]
    rows += [(500 + i, rows[i % 3][1], "a") for i in range(60)] + [(600, None, "a"), (601, rows[0][1], None), (None, "", "a"), (602, "word " * 5_000, "b")]
    key = lambda line: " ".join(line.split()).lower()
    held, pages = defaultdict(set), defaultdict(set)
    for _, text, host in rows:
        if text is not None and host is not None:
            pages[host].add(text)
            for line in text.split("\n"):
                held[host, key(line)].add(text)
    gone = {k for k, texts in held.items() if k[1] and len(texts) > 5 and (len(k[1].split()) >= 8 or len(texts) > 0.1 * len(pages[k[0]]))}
    want = []
    for name, text, host in rows:
        words = (text or "").split()
        left = sum(len(line.split()) for line in (text or "").split("\n") if (host, key(line)) not in gone)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
        failed = len(words) < 10 or 100 * len(repeated) > 50 * len(words)
        want.append((name, len(words), len(repeated), failed, not failed and 2 * left >= len(words), left))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    got = line_frequency_filter(docs, max_documents=5, max_share=0.1, min_words=10)
    got = [tuple(r) for r in got.select("doc_id", "n_words", "n_repeat_words", "base_failed", "kept", "words_left").collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_no_text_is_shuffled(spark):
    docs = spark.createDataFrame([(1, "a line", "a")], "doc_id long, text string, source string")
    plan = line_frequency_filter(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert "text" not in plan
