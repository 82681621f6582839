"""The prefix trie against a dictionary of all beginnings, on invented chat turns."""

import hashlib

import numpy as np

from tablewise.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, key string, path string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> dict[tuple, tuple]:
    """(conv_id, depth) -> the other columns of each node."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    found = {}
    for node, ids in members.items():
        below = [other for other in members if other[:len(node)] == node]
        parents = {other[:-1] for other in below if other}
        ends = sorted(c for c in ids if len(conversations[c]) == len(node))
        found[min(ids), len(node)] = (
            min(members[node[:-1]]) if node else None, len(ids), sum(len(other) == len(node) + 1 for other in below),
            sum(other not in parents for other in below),
            sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())
    return found


def rows_of(conversations):
    return [(c, n, role, text, "k", None) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]


def found_trie(turns, conversations=None):
    rows = prefix_trie.prefix_trie(turns, conversations).collect()
    found = {(r.conv_id, r.depth): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_trie_equals_a_plain_one(spark):
    rng = np.random.default_rng(3)
    conversations = {}
    for c in range(-20, 600):
        turns = [("user" if n % 2 == 0 else "assistant", "é" * int(rng.integers(0, 3))) for n in range(rng.integers(1, 7))]
        conversations[c] = turns
    conversations |= {c: [("user", "same")] * 3 for c in range(1000, 1400)}  # a large group of copies
    conversations[2000] = [("user", str(n % 7)) for n in range(150)]  # longer than two bands
    conversations[2001] = conversations[2000][:90] + [("user", "other")] * 20
    conversations |= {3000: [], 3001: []}
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert found_trie(spark.createDataFrame(rows_of(conversations), TURNS).repartition(7), ids) == plain_trie(conversations)


def test_odd_turns(spark):
    rows = [(1, 1, "user", "b", "", ""), (1, None, None, None, "", ""), (2, 0, "", "", "", ""), (2, 5, "user", "b", "", ""), (None, 0, "user", "b", "", ""),
            (3, 0, "user", "x" * 200_000, "", ""), (4, 0, "a", "bc", "", ""), (5, 0, "ab", "c", "", ""), (6, 0, "u", "t", "", ""), (6, 0, "u", "t", "", "")]
    expected = plain_trie({1: [("", ""), ("user", "b")], 2: [("", ""), ("user", "b")], 3: [("user", "x" * 200_000)], 4: [("a", "bc")], 5: [("ab", "c")],
                           6: [("u", "t"), ("u", "t")]})
    assert found_trie(spark.createDataFrame(rows, TURNS)) == expected
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).isEmpty()


def test_ids_of_a_group_are_hashed_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "PIECE", 3)
    batch = __import__("pyarrow").RecordBatch.from_pydict({"key": [b"a"] * 8 + [b"b"], "conv_id": [*range(8), 4]})
    pieces = list(prefix_trie._pieces([batch.slice(0, 5), batch.slice(5)]))
    found = [row for digests in prefix_trie._digests(pieces) for row in digests.to_pylist()]
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert [tuple(r.values()) for r in found] == [(0, 8, sha("0,1,2,3,4,5,6,7")), (4, 1, sha("4"))]
