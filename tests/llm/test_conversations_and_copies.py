"""Conversation tries, conversation repairs and exact copies against brute-force versions, on made-up rows."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import numpy as np
import pytest

from gridlake.llm import conversation_repair as repair
from gridlake.llm.exact_copies import build_index, exact_copies, look_up, perfect_hash, slots_of, text_digests
from gridlake.llm.prefix_trie import prefix_trie

# Further columns have names that the operators also use.
TURNS = "conv_id long, turn long, role string, text string, place string, audit int, high string"
DOCS = "doc_id long, text string, digest string, row string, copies int"


@pytest.fixture(scope="module")
def conversations() -> dict[int, list[tuple]]:
    """Invented chat turns: shared openings, copies, long and odd conversations."""
    rng = random.Random(3)
    say = lambda: rng.choice(["Yes.", "No", "why? ", "é ü.", "", None, " \n"])
    out = {}
    for c in range(60):
        turns = out[rng.randrange(c)][:rng.randint(0, 6)] if c and rng.random() < 0.7 else []
        turns = turns + [(rng.choice(["user", "assistant", "system", "tool", None]), say()) for _ in range(rng.randint(0, 4))]
        out[c * 700 + 5] = out[c] = turns
    out[999] = [(("user", "assistant")[i % 2], f"{i}.") for i in range(70)]
    out[1001] = []
    return out


@pytest.fixture(scope="module")
def tables(spark, conversations):
    # The first turn has no number.
    rows = [(c, i or None, role, text, "own", 1, "own") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, TURNS).repartition(3), spark.createDataFrame([(c,) for c in conversations], "conv_id long")


def test_prefix_trie(tables, conversations):
    members, ends = {}, {}
    for c, turns in sorted(conversations.items()):
        turns = tuple((r or "", t or "") for r, t in turns)
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
        ends.setdefault(turns, []).append(c)
    wanted = []
    for node, found in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n and m for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ids = ",".join(map(str, sorted(ends.get(node, []))))
        wanted.append((found[0], len(node), members[node[:-1]][0] if node else None, len(found), len(children), len(leaves),
                       saved, hashlib.sha256(ids.encode()).hexdigest()))
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, prefix_trie(*tables).collect()), key=key) == sorted(wanted, key=key)


def test_prefix_trie_of_odd_tables(tables):
    turns, names = tables
    assert prefix_trie(turns.limit(0), names.limit(0)).count() == 0
    root, = prefix_trie(turns.limit(0), names).collect()
    assert (root.depth, root.parent_conv_id, root.n_convs, root.n_leaves, root.saved_tokens) == (0, None, names.count(), 1, 0)


def cheapest_by_search(rows: list[tuple[str, int]]) -> tuple[int, str]:
    """Least cost and least edits among all scripts that give allowed roles, by trying them in order of cost."""
    heap, least, found = [(0, "", 0, "")], None, []
    while heap:
        cost, edits, i, roles = heapq.heappop(heap)
        if least is not None and cost > least:
            break
        if i == len(rows) and re.fullmatch(r"(s?(ua)+)?", roles):
            least = cost
            found.append(edits)
        if i < len(rows):
            role, fault = rows[i]
            extra = 3 * (fault == repair.TRUNCATED)
            heapq.heappush(heap, (cost + 4, edits + "D", i + 1, roles))
            if fault in (repair.FINE, repair.TRUNCATED):
                heapq.heappush(heap, (cost + extra, edits + "K", i + 1, roles + role))
                for other in "ua":
                    heapq.heappush(heap, (cost + 3 + extra, edits + "R", i + 1, roles + other))
        if cost + 3 <= 4 * len(rows):
            for other in "ua":
                heapq.heappush(heap, (cost + 3, edits + "I", i, roles + other))
    return least, min(found)


def test_cheapest_edits():
    rng = random.Random(7)
    for _ in range(400):
        rows = [(rng.choice("suaxuaua"), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(rng.randint(0, 5))]
        coded = bytes(4 * (".sua".find(role) if role != "x" else 0) + fault for role, fault in rows)
        assert repair.cheapest_edits(coded) == cheapest_by_search(rows), rows


def test_repaired_conversations(tables, conversations):
    turns, names = tables
    found = {r.conv_id: r for r in repair.repair_digests(turns, names).collect()}
    texts = {}
    for r in repair.repaired_turns(turns, repair.repair_reports(turns, names)).collect():
        texts.setdefault(r.conv_id, []).append((r.place, r.role, r.text))
    assert set(found) == set(conversations)
    for c, original in conversations.items():
        rows, seen = [], set()
        for turn in ((r or "", t or "") for r, t in original):
            stripped = turn[1].rstrip(" \n")
            fault = 1 if not stripped else 2 if turn in seen else 3 if stripped[-1] not in ".!?" else 0
            seen.add(turn)
            rows.append((turn, fault))
        kinds = [f for _, f in rows]
        report = found[c]
        assert [report.blank, report.duplicate, report.truncated, report.gaps] == [*map(kinds.count, (1, 2, 3)), 0]
        coded = bytes(4 * max(0, ".sua".find(r[:1] or "?")) + f for (r, _), f in rows)
        assert (report.cost, report.audit) == repair.cheapest_edits(coded)
        made, left = [], iter(rows)
        for edit in report.audit:
            due = "assistant" if made and made[-1][0][0] == "u" else "user"
            (role, text), _ = next(left) if edit != "I" else ((due, ""), 0)
            if edit != "D":
                made.append((role if edit == "K" else due, text))
        assert re.fullmatch(r"(s?(ua)+)?", "".join(r[0] for r, _ in made))
        assert [(r, t) for _, r, t in sorted(texts.get(c, []))] == made
        assert report.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in made).encode()).hexdigest()
    assert repair.repair_digests(turns.limit(0), names.limit(0)).count() == 0


def test_gaps_in_turn_numbers(spark):
    # An invented conversation with a turn without number, a repeated number and two numbers left out.
    turns = spark.createDataFrame([(1, t, "user", f"{i}.") for i, t in enumerate([None, 4, 4, 6, 8])], "conv_id long, turn long, role string, text string")
    report, = repair.repair_reports(turns, turns).collect()
    assert (report.gaps, report.illegal) == (2, 4)


@pytest.mark.parametrize("n", [0, 1, 7, 5000])
def test_perfect_hash_fills_its_slots(n):
    digests = np.random.default_rng(n).integers(0, 1 << 64, (n, 4), np.uint64, endpoint=False)
    assert sorted(slots_of(digests, *perfect_hash(digests)).tolist()) == list(range(n))


@pytest.fixture(scope="module")
def copied(spark):
    texts = ["a", "A", "a ", None, "", "é", "x" * 300_000, "line\n", "line"]
    rng = random.Random(2)
    rows = [(i * 7, rng.choice(texts), "own", "own", 0) for i in range(300)] + [(9001 + i, f"once {i}", "own", "own", 0) for i in range(40)]
    return rows, spark.createDataFrame(rows, DOCS).repartition(3)


def test_exact_copies(copied):
    rows, docs = copied
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(text or "", []).append(doc_id)
    wanted = [(i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids]
    assert sorted(map(tuple, exact_copies(docs).collect())) == sorted(wanted)
    assert exact_copies(docs.limit(0)).count() == 0


def test_lookups_tell_repeats_from_new_texts(copied):
    rows, docs = copied
    digests = text_digests(docs)
    index = build_index(digests.where("doc_id < 1000"), 3)
    found = {bytes(r.digest): (r.doc_id, r.copies) for r in look_up(index, digests.where("doc_id >= 1000"), 3).collect()}
    wanted = {}
    for doc_id, text, *_ in sorted(rows):
        name = hashlib.sha256((text or "").encode()).digest()
        wanted[name] = (doc_id, wanted.get(name, (0, 0))[1] + 1)
    assert found == wanted


def test_exact_copies_of_rows_that_repeat_an_id(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (2, "c")], "doc_id long, text string")
    found = exact_copies(docs).collect()
    assert sorted((r.text_sha256[:1], r.group_size) for r in found if r.kept) == sorted(
        (hashlib.sha256(t).hexdigest()[:1], n) for t, n in ((b"a", 3), (b"b", 2), (b"c", 1)))
    assert {r.keep_id for r in found if r.group_size == 3} == {1} and {r.keep_id for r in found if r.group_size == 2} == {None}
