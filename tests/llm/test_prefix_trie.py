"""The trie of conversations against one built from dictionaries."""

import hashlib
import random

from quarry.llm import prefix_trie as trie

COLUMNS = "conv_id long, turns array<struct<role: string, text: string>>"


def by_hand(conversations):
    """All nodes as rows, from the members of every prefix."""
    members = {}
    for conv_id, turns in conversations:
        path = tuple(((t or {}).get("role") or "", (t or {}).get("text") or "") for t in turns or ())
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append((conv_id, len(path)))
    out = []
    for path, own in members.items():
        below = [p for p in members if p[:len(path)] == path]
        ends = ",".join(str(c) for c, length in sorted(own) if length == len(path))
        out.append((min(own)[0], len(path), min(members[path[:-1]])[0] if path else None, len(own),
                    sum(len(p) == len(path) + 1 for p in below),
                    sum(not any(len(q) == len(p) + 1 and q[:-1] == p for q in below) for p in below),
                    sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def found(spark, conversations, extra=""):
    rows = [(*row, "x") for row in conversations] if extra else conversations
    return sorted((tuple(r) for r in trie.prefix_trie(spark.createDataFrame(rows, COLUMNS + extra)).collect()), key=str)


def made_up(count, seed):
    """Made-up chats that share many beginnings."""
    rng = random.Random(seed)
    for number in range(count):
        yield number * 1000, [{"role": "user" if i % 2 else "bot", "text": rng.choice(("hé", "no", "", "what?"))}
                              for i in range(rng.randint(0, 9))]


def test_nodes_equal_a_trie_of_dictionaries(spark):
    conversations = list(made_up(300, 3))
    assert found(spark, conversations) == by_hand(conversations)


def test_wrong_estimates_change_nothing(spark, monkeypatch):
    conversations = list(made_up(200, 4))
    monkeypatch.setattr(trie, "MOST_CELLS", 16)
    assert found(spark, conversations) == by_hand(conversations)


def test_only_possibly_shared_prefixes_are_grouped(spark):
    conversations = [(i, [{"role": "user", "text": "hello"}] + [{"role": "bot", "text": f"{i} {d}"} for d in range(9)]) for i in range(80)]
    paths = trie._screened(trie._paths(spark.createDataFrame(conversations, COLUMNS)))
    assert paths.where("shared < 1").count() == 0 and paths.where("shared > 1").count() < 8
    assert found(spark, conversations) == by_hand(conversations)


def test_odd_rows(spark):
    hello = {"role": "user", "text": "hello"}
    conversations = [(5, None), (4, []), (3, [None]), (2, [{"role": None, "text": None}, hello]), (7, [hello] * 300), (8, [hello] * 300),
                     (9, [{"role": "user", "text": "long " * 200_000}]), (-1, [hello])]
    assert found(spark, [*conversations, (None, [hello])], ", depth string") == by_hand(conversations)
    assert found(spark, []) == []
