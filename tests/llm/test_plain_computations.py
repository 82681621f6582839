"""Training-data operators compared with plain Python computations; all texts, turns and credentials are made up for the tests."""

import hashlib
import itertools
import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablewise.llm import chat, exact_dedup, mixing, secret_scan, token_files, toxicity, warc_archive
from tests.llm.test_training_data import tokenizer_file


def test_toxicity_scores_equal_a_search_term_by_term():
    rng = np.random.default_rng(1)
    words = sorted({"".join(rng.choice(list("abc"), rng.integers(2, 5))) for _ in range(30)})
    terms = [toxicity.Term(w, bool(i % 2), 1.0 + i) for i, w in enumerate(words[:20])]
    exceptions = tuple(f"{a} {b}" for a, b in zip(words[:5], words[20:]))
    scorer = toxicity.Scorer(terms, exceptions, density=0.5)

    def places(text, pattern, whole):
        for start in range(len(text)):
            end = start + len(pattern)
            if text.startswith(pattern, start) and not text[:start][-1:].isalnum() and not (whole and text[end: end + 1].isalnum()):
                yield start, end

    for _ in range(300):
        text = "".join(rng.choice(list("aabbcc  ."), rng.integers(0, 80)))
        spared = [p for e in exceptions for p in places(text, e, True)]
        total = sum(t.weight for t in terms for a, b in places(text, t.text, t.whole_word) if not any(x <= a and b <= y for x, y in spared))
        per_word = total / (len(text.split()) + 10)
        assert scorer.score(text) == pytest.approx(per_word / (per_word + 0.5))


def test_plain_secrets_equal_a_search_by_runs_of_characters():
    rng = np.random.default_rng(2)
    pieces = ["AKIA", "ABCDEFGH1234", "0123456789abcdef", "AKIAAKIA", "token", "api_key", "Secret", ":", "=", " ", '"', "short", "longer-value.1", "é", "\n", "AB"]
    names = ("password", "passwd", "secret", "token", "api_key", "apikey")

    def runs(text, allowed):
        for inside, run in itertools.groupby(range(len(text)), lambda i: text[i] in allowed):
            if inside:
                run = list(run)
                yield run[0], run[-1] + 1

    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    value = set(capitals) | set(capitals.lower()) | set("+/_.=-")

    def assignments(text):
        at = 0
        while at < len(text):
            name = next((n for n in names if text[at: at + len(n)].lower() == n), None)
            rest = re.match(r"""["']?\x20*[:=]\x20*["']?""", text[at + len(name):]) if name else None
            start = end = at + len(name) + rest.end() if rest else at
            while rest and end < len(text) and text[end] in value:
                end += 1
            if end > start:
                if end - start >= 8:
                    yield at, end
                at = end
            else:
                at += 1

    for _ in range(400):
        text = "".join(rng.choice(pieces, rng.integers(0, 25)))
        expected = {("hex", a, b) for a, b in runs(text, "0123456789abcdef") if b - a >= 32}
        expected |= {("access", a + i, b) for a, b in runs(text, capitals) if (i := text[a:b].find("AKIA")) >= 0 and b - a - i >= 16}
        expected |= {("assign", a, b) for a, b in assignments(text)}
        assert {s for s in secret_scan.secrets_in(text) if s[0] in ("assign", "access", "hex")} == expected, text


def test_exact_duplicates_equal_a_dictionary_of_texts(spark):
    rng = np.random.default_rng(3)
    rows = [(int(i), None if rng.random() < 0.05 else "".join(rng.choice(list("ab \t\n"), rng.integers(0, 7)))) for i in rng.permutation(1500)]
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    expected = {(i, min(group)[1], len(group), i == min(group)[1], hashlib.sha256(text.encode()).hexdigest())
                for text, group in groups.items() for _, i in group}
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(7)).collect()
    assert len(found) == len(rows) and {tuple(r) for r in found} == expected


def test_budgets_and_choice_equal_a_plain_distribution(spark):
    rng = np.random.default_rng(4)
    rows = [(i, "x" * int(rng.integers(0, 400)), str(rng.choice(["a", "b", "c"], p=[0.7, 0.2, 0.1])), str(rng.choice(["u", "v", "w"], p=[0.8, 0.15, 0.05]))) for i in range(4000)]
    weights = {"top": {"a": 1.0, "b": 3.0, "c": 2.0}, "leaf": {"w": 4.0}}
    size = {i: -(-(len(text) + 1) // 4) for i, text, *_ in rows}
    supply = defaultdict(int)
    for i, _, top, leaf in rows:
        supply[top, leaf] += size[i]

    def distribute(budget, children):
        """Budgets of (name, weight, capacity) children: those that can't use their share leave the rest to the others."""
        budgets, left = {}, list(children)
        while left:
            fill = budget / sum(w for _, w, _ in left)
            full = [c for c in left if c[2] <= fill * c[1]]
            budgets |= {name: capacity for name, _, capacity in full} if full else {name: fill * w for name, w, _ in left}
            budget -= sum(capacity for *_, capacity in full)
            left = [c for c in left if c not in full] if full else []
        return budgets

    under = lambda top: {leaf: 2 * n for (t, leaf), n in supply.items() if t == top}
    tops = distribute(0.9 * sum(supply.values()), [(t, weights["top"][t], sum(under(t).values())) for t in "abc"])
    expected = {(t, leaf): b for t in "abc" for leaf, b in distribute(tops[t], [(x, weights["leaf"].get(x, 1.0), n) for x, n in under(t).items()]).items()}
    docs = spark.createDataFrame(rows, "doc_id long, text string, top string, leaf string")
    found = mixing.mix(docs, {"top": F.col("top"), "leaf": F.col("leaf")}, weights, share=0.9, epochs=2).collect()
    assert len({(r.doc_id, r.epoch) for r in found}) == len(found)
    used = defaultdict(int)
    for r in found:
        used[r.top, r.leaf] += size[r.doc_id]
    assert set(used) == set(expected)
    for leaf, budget in expected.items():
        assert abs(used[leaf] - budget) <= 101  # one document
        # A second epoch begins only where the first is complete.
        second = [r for r in found if (r.top, r.leaf) == leaf and r.epoch == 1]
        assert not second or sum(size[r.doc_id] for r in found if (r.top, r.leaf) == leaf and r.epoch == 0) == supply[leaf]


def test_maximal_conversations_equal_a_search_of_all_pairs(spark):
    rng = np.random.default_rng(5)
    talks = {i: [(str(rng.choice(["user", "assistant"])), str(rng.choice(["yes", "no"]))) for _ in range(rng.integers(1, 6))] for i in range(300)}
    rows = [(i, 3 * n, *turn) for i, turns in talks.items() for n, turn in enumerate(turns)]
    expected = {}
    for i, turns in talks.items():
        if not any(len(other) > len(turns) and other[: len(turns)] == turns for other in talks.values()):
            same = [j for j, other in talks.items() if other == turns]
            expected[min(same)] = (len(turns), len(same))
    found = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.conv_id: (r.turns, r.copies) for r in found} == expected
    assert all(r.text == "".join(chat.TURN.format(role=role, text=text) for role, text in talks[r.conv_id]) for r in found)


def test_archived_copies_equal_a_dictionary_of_payloads(spark, tmp_path):
    rng = np.random.default_rng(6)
    pages = [(i, f"http://site/{i}", str(rng.choice(["é", "b"])) * int(rng.choice([3, 499, 500, 999, 1000, 2000]))) for i in range(200)]
    latest = {html: i for i, _, html in pages if len(html.encode()) >= 1000}
    path = str(tmp_path / "archives")
    warc_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    found = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc_archive.read_archives(spark, path).collect()}
    for i, _, html in pages:
        payload, original = html.encode(), latest.get(html, i)
        kind = ("response", None) if original == i else ("revisit", original)
        assert found[i] == (len(payload), hashlib.sha1(payload).hexdigest(), *kind)
    assert len(found) == len(pages)
    empty = str(tmp_path / "empty")
    warc_archive.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), empty)
    assert warc_archive.read_archives(spark, empty).isEmpty()


def test_token_files_have_dictionaries_deltas_and_page_indexes(spark, tmp_path):
    path = tmp_path / "tokens"
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("some words that come again ").alias("text"))
    token_files.write_token_files(docs, str(path), tokenizer_file("word_bpe_49k.json"), end_id=1)
    for file in path.glob("*.parquet"):
        group = pq.ParquetFile(file).metadata.row_group(0)
        columns = {group.column(i).path_in_schema.split(".")[0]: group.column(i) for i in range(group.num_columns)}
        assert "RLE_DICTIONARY" in columns["tokens"].encodings and "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
        assert all(c.has_offset_index and c.has_column_index for c in columns.values())
    empty = str(tmp_path / "empty")
    token_files.write_token_files(docs.limit(0), empty, tokenizer_file("word_bpe_49k.json"), end_id=1)
    assert token_files.read_token_files(spark, empty).isEmpty()


def test_pipeline_drops_toxic_documents_and_copies_only(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(7)
    prose = lambda i: [f"unique{i:05}"] + [f"w{n}" for n in rng.integers(0, 5000, 120)]
    # Some 150 toxic labels to learn from: with a few dozen, rare words enter the lexicon by chance and clean documents go too.
    texts = {i: prose(i) for i in range(1000)}
    toxic = set(range(0, 1000, 5))
    for i in toxic:
        for at in (20, 50, 80):
            texts[i][at] = "zorgfoul"  # an invented insult
    rows = {i: " ".join(words) for i, words in texts.items()}
    rows |= {10_000 + i: rows[i].replace(" ", "  ", 1) for i in range(1, 50, 5)}  # the longer copy stays
    rows |= {20_000 + i: " ".join([*texts[i][:-1], "end"]) for i in range(2, 50, 5)}
    documents = [(i, text, "en", "web", len(text)) for i, text in rows.items()]
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, int(i in toxic)) for i in range(1000)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    stages, write = {}, corpus_pipeline.written
    monkeypatch.setattr(corpus_pipeline, "written", lambda df, name: stages.setdefault(name, write(df, name)))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {name: {r.doc_id for r in df.select("doc_id").collect()} for name, df in stages.items()}
    assert ids["toxicity"] == set(rows) - toxic
    assert ids["exact-copies"] == ids["toxicity"] - set(range(1, 50, 5))
    assert ids["near-copies"] == ids["exact-copies"] - {20_000 + i for i in range(2, 50, 5)}
    assert ids["source-mix"] < ids["near-copies"] and len(ids["source-mix"]) == pytest.approx(0.8 * len(ids["near-copies"]), rel=0.02)
    assert {r.doc_id for r in packed} == ids["source-mix"]
