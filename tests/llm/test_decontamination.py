"""Benchmark passages in documents against a plain search, on texts that the tests build."""

import re

import numpy as np

from tablewise.llm import decontamination

DOCS = "doc_id long, text string, key string, row string"
ITEMS = "item_id long, text string, window string"


def plain_contamination(docs, items, words=10):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = {}
    for item_id, text in items:
        found = split(text)
        n = min(words, len(found))
        for at in range(len(found) - n + 1) if n else ():
            windows.setdefault(tuple(found[at: at + n]), set()).add("" if item_id is None else str(item_id))
    sizes = {len(w) for w in windows}
    for doc_id, text in docs:
        found, hit, owners = split(text), set(), set()
        for n in sizes:
            for at in range(len(found) - n + 1):
                if own := windows.get(tuple(found[at: at + n])):
                    hit.update(range(at, at + n))
                    owners |= own
        yield doc_id, len(found), len(hit), sorted(owners)


def test_passages_equal_a_plain_search(spark):
    rng = np.random.default_rng(2)
    vocabulary = ["the", "of", "and", "é", "ß1", "B", "a", "c", "Dog", "漢字"]
    text = lambda n: " ".join(rng.choice(vocabulary, n, p=[0.3, 0.3, *[0.05] * 8]))
    items = [(i, text(int(rng.integers(1, 30)))) for i in range(60)]
    items += [(60, items[0][1]), (None, items[1][1]), (61, None), (62, " ,.!"), (63, "One"), (64, "two-words"), (65, "x" * 100_000)]
    docs = [(i, text(int(rng.integers(0, 80)))) for i in range(150)]
    for i, (_, item) in enumerate(items):
        docs.append((1000 + i, f"{text(3)}.{(item or '').upper()}; {text(4)}\n{item}"))
    docs += [(2000, None), (2001, ""), (2002, "one"), (2002, "one"), (None, "two words"), (2003, "word " * 50_000 + (items[5][1] or ""))]
    found = decontamination.contamination(spark.createDataFrame([(*d, "k", None) for d in docs], DOCS).repartition(5),
                                          spark.createDataFrame([(*i, "w") for i in items], ITEMS))
    by_text = lambda rows: sorted(rows, key=repr)
    assert by_text(tuple(r) for r in found.collect()) == by_text(plain_contamination(docs, items))


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b", None, None)], DOCS), spark.createDataFrame([], ITEMS)
    assert [tuple(r) for r in decontamination.contamination(docs, items).collect()] == [(1, 2, 0, [])]
    assert decontamination.contamination(docs.limit(0), spark.createDataFrame([(1, "a b", None)], ITEMS)).isEmpty()
