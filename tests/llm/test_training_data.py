"""Training-data operators against brute force, round trips and held-out labels, on small invented rows."""

import base64
import hashlib
import os
import struct
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewise.llm import bit_sliced, chat, exact_dedup, mixing, near_dedup, packing, secret_scan, token_files, toxicity, warc_archive
from tablewise.llm.encoding import TextEncoder
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, _content string, digest string"
# Made up for the tests: odd texts, nulls, ties, repeated rows and one very long text.
ODD = [(1, "a b c", None, "x"), (2, "a  b\nc", "y", None), (3, None, None, None), (4, "", None, None), (5, " \t", None, None),
       (6, "x" * 200_000, None, None), (7, "ABC", None, None), (7, "ABC", None, None), (8, "abc", None, None), (9, "é ß 漢字 <|endoftext|>", None, None)]


def frame(spark, rows, schema=DOCS):
    return spark.createDataFrame(rows, schema)


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_tokenizer(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file(name))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_equals_the_tokenizer(name):
    plain = plain_tokenizer(name)
    with open(tokenizer_file(name), encoding="utf-8") as f:
        cached = TextEncoder(f.read())

    @settings(max_examples=400, deadline=None)
    @given(st.lists(st.sampled_from([*"aAbé İΣß.,'s!)\n \t1 ́漢ſ", "<|endoftext|>", "<|ENDOFTEXT|>"]), max_size=25).map("".join))
    def check(text):
        ids = cached.encode(text)
        assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == plain.encode(text, add_special_tokens=False).ids

    check()


def test_exact_duplicates_of_odd_rows(spark):
    found = exact_dedup.exact_duplicates(frame(spark, ODD)).collect()
    assert len(found) == len(ODD)
    groups = {r.doc_id: (r.keep_id, r.group_size) for r in found}
    # Ids 1 and 2 equal id 8 without white space; the longest text stays.
    assert groups[1] == groups[2] == groups[8] == (2, 3) and groups[3] == groups[4] == groups[5] == (5, 3) and groups[7] == (7, 2)
    assert sum(r.kept for r in found) == len({r.text_sha256 for r in found})
    assert sorted(r.doc_id for r in exact_dedup.without_exact_duplicates(frame(spark, ODD)).collect()) == sorted(r.doc_id for r in found if r.kept)


def test_copies_that_span_many_tasks_stay_one_group(spark):
    rows = [(i, "same text" if i % 3 else f"text {i}", None, None) for i in range(3000)]
    found = exact_dedup.exact_duplicates(frame(spark, rows)).where("group_size > 1").collect()
    assert {(r.keep_id, r.group_size) for r in found} == {(1, 2000)} and sum(r.kept for r in found) == 1


def test_near_duplicates_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = []
    for base in range(25):
        words = list(rng.choice(vocabulary, rng.integers(3, 150)))
        for _ in range(rng.integers(1, 9)):
            copy = list(words)
            for at in rng.integers(0, len(copy), rng.integers(0, 4)):
                copy[at] = str(rng.choice(vocabulary))
            rows.append((len(rows), " ".join(copy), None, None))
    rows += [(900, None, None, None), (901, "", None, None), (902, "two words", None, None), (903, "Two\twords", None, None)]
    sets = {i: {tuple(w[j: j + 3]) for j in range(max(1, len(w) - 2))} if (w := (t or "").lower().split()) else set() for i, t, *_ in rows}
    root = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in rows:  # passes of the smallest id along all links
        for a, b in links:
            root[a] = min(root[a], root[b])
    found = near_dedup.near_duplicates(frame(spark, rows), words=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in found} == root
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}


def test_near_duplicates_among_texts_of_one_template(spark):
    # Made up for the test: 450 words of template and 50 own words, each text with one near copy.
    template = " ".join(f"t{i}" for i in range(450))
    rows = []
    for i in range(400):
        own = [f"o{i}_{j}" for j in range(50)]
        rows += [(2 * i, f"{template} {' '.join(own)}", None, None), (2 * i + 1, f"{template} {' '.join(own[:-1])} end{i}", None, None)]
    found = near_dedup.near_duplicates(frame(spark, rows), words=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(800)}


def test_large_group_of_near_copies_needs_few_comparisons(spark, monkeypatch):
    # Made up for the test: 400 copies of one text, each with its own three words changed.
    rng = np.random.default_rng(8)
    rows = []
    for i in range(400):
        copy = [f"w{j}" for j in range(300)]
        for at in rng.choice(300, 3, replace=False):
            copy[at] = f"own{i}_{at}"
        rows.append((i, " ".join(copy), None, None))
    compared, linked = [], near_dedup._linked
    monkeypatch.setattr(near_dedup, "_linked", lambda pairs, *rest: compared.append(pairs.count()) or linked(pairs, *rest))
    found = near_dedup.near_duplicates(frame(spark, rows), words=3, percent=85).collect()
    assert {r.component_id for r in found} == {0} and len(found) == 400
    assert 399 <= sum(compared) <= 2 * 400


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    found = {r.id: r.root for r in near_dedup.components(links).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {101: 100}


def test_packing_covers_every_token_once(spark):
    rows = frame(spark, ODD + [(20 + i, "word " * (i * 7 % 400), None, None) for i in range(300)])
    plain = plain_tokenizer("byte_bpe_50k.json")
    packed = packing.pack_documents(rows.where("doc_id <> 7"), tokenizer_file("byte_bpe_50k.json"), 0, window=256)
    pieces = packed.collect()
    digests = {(r.doc_id, r.start): r.ids_crc32 for r in packing.with_digests(packed).collect()}
    ids = {r.doc_id: np.array(plain.encode(r.text or "", add_special_tokens=False).ids + [0], "<u4") for r in rows.collect()}
    at, fill = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        expected = ids[p.doc_id][p.start: p.start + p.length]
        assert p.start == at.get(p.doc_id, 0) and p.ids == expected.tolist() and digests[p.doc_id, p.start] == zlib.crc32(expected)
        at[p.doc_id] = p.start + p.length
    assert at == {i: len(x) for i, x in ids.items() if i != 7}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == fill.get(p.sequence_id, 0)
        fill[p.sequence_id] = p.offset + p.length
    assert all(n <= 256 and n & (n - 1) == 0 for n in fill.values())


def test_token_files_round_trip(spark, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(frame(spark, ODD), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    plain, start = plain_tokenizer("word_bpe_49k.json"), 0
    for row, (doc_id, text, *_) in zip(token_files.read_token_files(spark, path).orderBy("start").collect(), ODD):
        expected = plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.doc_id, row.start, row.n_tokens, row.tokens) == (doc_id, start, len(expected), expected)
        start += len(expected)


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é</p>" * 300
    pages = [(1, "http://a/\r\nb", long), (2, None, long), (3, "http://c", "short"), (4, "http://d", "short"), (5, "http://e", None)]
    path = str(tmp_path / "archives")
    warc_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    found = {r.page_id: r for r in warc_archive.read_archives(spark, path, payloads=True).collect()}
    assert {i: r.refers_to for i, r in found.items()} == {1: 2, 2: None, 3: None, 4: None, 5: None}
    for i, _, html in pages:
        payload = (html or "").encode()
        assert found[i].payload_digest == hashlib.sha1(payload).hexdigest() and found[i].payload_bytes == len(payload)
        assert found[i].payload == (None if i == 1 else payload)


def test_secrets_are_confirmed_by_structure():
    # All credentials here are made up for the test.
    number = lambda n: b"\x02\x01" + bytes([n])
    key = b"".join(number(n) for n in [0, 3, 5, 7, 11, 13, 17, 19, 23]) + b"\x04\x20" + b"k" * 32
    key = b"\x30" + bytes([len(key)]) + key
    part = lambda x: base64.urlsafe_b64encode(x).decode().rstrip("=")
    token = f"{part(b'{\"alg\":\"HS256\"}')}.{part(b'{\"sub\":1}')}.c2ln"
    text = f"key {base64.b64encode(key).decode()} cut {base64.b64encode(key[:-3]).decode()} {token} password = abc token:abcdefgh AKIA{'A' * 12}"
    found = [(kind, text[a:b]) for kind, a, b in secret_scan.secrets_in(text)]
    assert found == [("private_key", base64.b64encode(key).decode()), ("signed_token", token), ("assign", "token:abcdefgh"), ("access", "AKIA" + "A" * 12)]
    assert secret_scan.secrets_in("") == []
    item = lambda tag, data: bytes([tag, len(data)]) + data
    dsa = item(0x30, number(0) + b"".join(item(0x02, bytes([n]) * 20) for n in range(1, 6)))
    encrypted = item(0x30, item(0x30, item(0x06, bytes.fromhex("2a864886f70d01050d")) + item(0x30, b"")) + item(0x04, b"e" * 64))
    digest = item(0x30, item(0x30, item(0x06, bytes.fromhex("608648016503040201")) + item(0x05, b"")) + item(0x04, b"d" * 64))
    for data, kinds in ((dsa, ["private_key"]), (encrypted, ["private_key"]), (digest, [])):
        assert [kind for kind, *_ in secret_scan.secrets_in(f"{'word ' * 100_000}{base64.b64encode(data).decode()}")] == kinds


def test_private_keys_over_several_lines():
    # All keys here are made up for the test: the general form with an elliptic curve key of 241 bytes, and a key file.
    item = lambda tag, data: bytes([tag]) + (bytes([len(data)]) if len(data) < 128 else b"\x81" + bytes([len(data)])) + data
    key = item(0x30, b"\x02\x01\x00" + item(0x30, item(0x06, b"curve") + item(0x06, b"named")) + item(0x04, b"k" * 216))
    part = lambda data: len(data).to_bytes(4, "big") + data
    key_file = b"openssh-key-v1\0" + part(b"none") * 2 + part(b"") + b"\0\0\0\1" + part(b"p" * 51) + part(b"s" * 137)
    assert len(key) == 241
    for data in (key, key_file):
        letters = base64.b64encode(data).decode()
        lines = [letters[i: i + 64] for i in range(0, len(letters), 64)]
        for end in ("\n", "\r\n", "\\n", "\\r\\n"):
            whole = end.join(lines)
            bare = whole.rstrip("=")
            for before, kept, after in [("", whole, ""), ("-----BEGIN PRIVATE KEY-----", whole, "-----END PRIVATE KEY-----"),
                                        ("key:", bare, "The next line"), ("key:", bare, whole)]:
                text = f"{before}{end}{kept}{end}{after}"
                found = [text[a:b] for kind, a, b in secret_scan.secrets_in(text) if kind == "private_key"]
                assert found == ([kept, whole] if after == whole else [kept])
    assert secret_scan.encoded_private_keys("M" * 60 + "\nM\nMI\nMIIB") == []


@pytest.mark.parametrize("block_rows,chunk_queries", [(16_384, 1_024), (60, 3)])
def test_top_k_equals_brute_force_with_ties(spark, monkeypatch, block_rows, chunk_queries):
    monkeypatch.setattr(bit_sliced, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(bit_sliced, "CHUNK_QUERIES", chunk_queries)
    rng = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in rng.integers(-3, 4, 5) / 256]) for i in range(400)]
    odd = [(500, None), (501, [1.0, None, 0.0, 0.0, 0.0]), (502, [float("nan")] * 5), (503, [float("inf")] * 5)]
    rows = bit_sliced.quantised(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>"))
    found = bit_sliced.top_inner_products(rows, rows.where("vec_id % 50 = 0"), 5).collect()
    values = np.array([np.round(np.array(v) * 256) for _, v in vectors], int)
    expected = []
    for q in range(0, 400, 50):
        scores = values @ values[q]
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-scores[i], i))[:5]
        expected += [(q, n + 1, i, scores[i]) for n, i in enumerate(best)]
    assert sorted(tuple(r) for r in found) == expected


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in toxicity.document_toxicity(spark, folder).collect() if r.held_out and r.doc_id in labels]
    assert len(rows) > 500 and sum(r.predicted == labels[r.doc_id] for r in rows) >= 0.98 * len(rows)


def test_folding_and_exceptions():
    scorer = toxicity.Scorer([toxicity.Term(toxicity.fold("trash"), True, 8.0), toxicity.Term(toxicity.fold("idiot"), True, 8.0)])
    assert min(scorer.score(t) for t in ("you trash", "you tr4sh", "an 1d10t", "ｉｄｉоt", "ＴＲＡＳＨ", "tr\u00e1s\u200bh", "1d\uff11ot")) > 0.3
    for disguised, letter in toxicity.LOOK_ALIKES.items():
        assert toxicity.fold(chr(disguised)) == toxicity.fold(chr(letter)) == toxicity.fold(chr(letter).upper())
    for code in range(0x21, 0x7F):
        assert toxicity.fold(chr(code + 0xFEE0)) == toxicity.fold(chr(code))
    assert scorer.score("the trash can") == scorer.score("trashy idiots") == scorer.score("") == scorer.score(None) == 0


def test_shortage_goes_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "z", 1000)], "top string, leaf string, supply long")
    found = {r.leaf: r.budget for r in mixing.leaf_budgets(leaves, ("top", "leaf"), {}, 400 / 2010, 1).collect()}
    assert found == pytest.approx({"x": 10, "y": 190, "z": 200})


def test_mix_meets_its_budget_and_keeps_columns(spark):
    docs = frame(spark, [(i, "x" * (i % 50), "hot" if i % 3 else None, "d") for i in range(3000)])
    chosen = mixing.mix(docs, {"source": F.col("_content")}, weights={}, share=0.5, epochs=1)
    assert chosen.columns == [*docs.columns, "epoch"]
    total = lambda df: df.agg(F.sum(mixing.token_estimate(F.col("text")))).first()[0]
    assert abs(total(chosen) / total(docs) - 0.5) < 0.01 and chosen.groupBy("doc_id").count().where("count > 1").isEmpty()


CLASHING = ("_content", "_kept", "kept", "content", "end", "whole", "_source", "_epoch", "epoch", "plan", "position", "tokens", "range")


def test_columns_of_any_name_come_back_unchanged(spark):
    rows = [(i, f"text number {i} " * 20, *(f"{name}{i}" for name in CLASHING)) for i in range(50)]
    docs = frame(spark, rows, ", ".join(["doc_id long", "text string", *(f"{name} string" for name in CLASHING)]))
    mixed = mixing.mix(docs, {"source": F.lit("a")}, weights={}, share=1.0, epochs=1)
    assert mixed.columns == [*docs.columns, "epoch_"]
    for found in (exact_dedup.without_exact_duplicates(docs), near_dedup.without_near_duplicates(docs), mixed.drop("epoch_"), toxicity.without_toxic(docs, [])):
        assert found.columns == docs.columns and sorted(map(tuple, found.collect())) == sorted(rows)


def test_snapshots_collapse_into_the_longest_conversation(spark):
    # Invented chat turns.
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "<|im_end|>"), (3, 0, "user", "hi"), (3, 1, "assistant", "<|im_end|>"),
             (4, 0, "user", "hi"), (4, 1, None, None), (5, 0, "user", "hi"), (5, 0, "user", "hi")]
    found = {r.conv_id: (r.turns, r.copies, r.text) for r in chat.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    hi = "<|im_start|>user\nhi<|im_end|>\n"
    assert found == {2: (2, 2, hi + "<|im_start|>assistant\n< |im_end|><|im_end|>\n"), 4: (2, 1, hi + "<|im_start|>unknown\n<|im_end|>\n")}


def test_empty_tables(spark):
    docs = frame(spark, [])
    assert exact_dedup.without_exact_duplicates(docs).isEmpty() and near_dedup.without_near_duplicates(docs).isEmpty()
    assert packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), 0).isEmpty() and secret_scan.scan_secrets(docs).isEmpty()
    assert mixing.mix(docs, {"source": F.col("digest")}).isEmpty()
    vectors = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert bit_sliced.top_inner_products(vectors, vectors, 5).isEmpty()
    assert chat.format_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).isEmpty()
