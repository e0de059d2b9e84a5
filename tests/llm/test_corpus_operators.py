"""Corpus operators against brute-force versions, exact round trips and held-out accuracy, on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import tempfile
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridlake.llm import huffman, jaccard_join, merkle, mixing, packing, quality, repeats, rollups, stages, toxicity, url_rules
from gridlake.llm.components import components
from gridlake.llm.queries import tokenizer_path
from gridlake.llm.tokens import token_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
STAGES = [stages.passing_quality, stages.one_of_each_group, stages.without_repeated_passages, stages.mixed]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, size string, path string"


def made_up_texts() -> list[str | None]:
    """Invented words: plain texts, copies, near copies, shared passages, and odd cases."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghilmnoprstuvé", k=rng.randint(2, 9))) for _ in range(900)]
    say = lambda n: " ".join(rng.choices(words, k=n))
    base, passage = say(120), say(40)
    near = [" ".join(w if rng.random() > 0.01 else "x" + w for w in base.split()) for _ in range(12)]
    shared = [f"{say(60)}\n{passage}\n{say(30)}" for _ in range(5)]
    odd = [None, "", " \n\t", "one", "It's <|endoftext|> A\x1cB don't 12", "ab " * 400, "é" * 260, say(4000), "a b c d e f"]
    return [base, *near, base, *shared, shared[0].upper(), *odd, *[say(rng.randint(1, 200)) for _ in range(20)]]


@pytest.fixture(scope="module")
def rows():
    return [(i * 3 + 1, t, [None, "en", "fr"][i % 3], ["a", "a", "a", "b", None][i % 5], 0, 7, "own", "own")
            for i, t in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Its further columns have names that the operators also use.
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def tokens(rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path())
    return {r[0]: np.array([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 1], "<u4") for r in rows}


@pytest.mark.parametrize("block", [1 << 18, 700])
def test_token_files_round_trip(spark, docs, tokens, block):
    path = tempfile.mkdtemp() + "/t"
    huffman.write_token_files(token_table(docs, tokenizer_path(), ["doc_id"]), path, block_tokens=block)
    found = {r.doc_id: r for r in huffman.document_digests(spark, path).collect()}
    start = 0
    for doc_id, ids in sorted(tokens.items()):
        assert tuple(found.pop(doc_id))[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert not found
    assert huffman.encoded_documents(docs.limit(0), tokenizer_path(), tempfile.mkdtemp() + "/t").count() == 0


@pytest.mark.parametrize("longest", [4, 6, 18])
def test_huffman_blocks_and_limits(longest):
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89])
    book = huffman.Codebook(np.arange(11) * 7, huffman.code_lengths(counts, longest))
    assert book.longest <= longest and sum(2.0 ** -book.lengths) == 1
    ids = np.random.default_rng(1).choice(np.arange(11) * 7, 5000, p=counts / counts.sum()).astype(np.uint32)
    payload, checkpoints = huffman.encode_block(ids, *book.by_id())
    assert (huffman.decode_block(payload, checkpoints, len(ids), book.table(), book.longest) == ids).all()


def test_joined_checksums():
    data = bytes(range(256)) * 5
    parts = [data[:7], data[7:800], data[800:]]
    assert huffman.joined_crc([(zlib.crc32(p), len(p)) for p in parts]) == zlib.crc32(data)


def test_packing_keeps_every_id_once_and_fills_windows(docs, tokens):
    pieces = packing.packed_pieces(docs, tokenizer_path()).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        at = 0
        for p in own.itertuples():
            assert p.start == at and p.ids_crc32 == zlib.crc32(tokens[doc_id][at:at + p.length].tobytes())
            at += p.length
        assert at == len(tokens[doc_id]) == p.doc_tokens
    assert set(pieces.doc_id) == set(tokens)
    filled = pieces.groupby("sequence_id").length.sum()
    assert (filled.sort_index()[:-1] == packing.WINDOW).all()
    assert packing.packed_pieces(docs.limit(0), tokenizer_path()).count() == 0


@pytest.mark.parametrize("share", [None, "weight"])
def test_packed_sources_keep_their_shares_throughout(spark, share):
    rng = random.Random(6)
    rows = [(i, "abc"[i % 3], rng.randint(0, 5000 if i % 3 else 900), [3, 1, 4][i % 3]) for i in range(900)]
    table = spark.createDataFrame(rows, "row long, source string, n_tokens long, weight int")
    pieces = packing.pack(table, share=share).collect()
    held = {source: sum(r[2] for r in rows if r[1] == source) for source in "abc"}
    assert {s: sum(p.length for p in pieces if rows[p.row][1] == s) for s in "abc"} == held
    weights = dict(zip("abc", (3, 1, 4))) if share else held
    taken = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        taken[rows[p.row][1]] += p.length
        if any(taken[s] == held[s] for s in "abc"):
            break  # a source has run out
        wanted = {s: sum(taken.values()) * weights[s] / sum(weights.values()) for s in "abc"}
        # No balance ever exceeds a packet of each source.
        assert all(abs(taken[s] - wanted[s]) <= 3 * packing.WINDOW for s in "abc")
    assert sum(taken.values()) > sum(held.values()) / 8


def test_mix_meets_targets(docs, rows):
    taken = mixing.words_taken(docs).toPandas().set_index("doc_id")
    sizes = {r[0]: len(WORD.findall(r[1] or "")) for r in rows}
    assert taken["size"].to_dict() == sizes and (taken.taken <= 3 * taken["size"]).all()
    source = {r[0]: r[3] or "~" for r in rows}
    by_source = taken.groupby(taken.index.map(source)).agg({"taken": "sum", "target": "first", "source_size": "first", "size": "sum"})
    assert (abs(by_source.taken - by_source.target) <= 1).all() and (by_source["size"] == by_source.source_size).all()
    assert by_source.target.sum() == pytest.approx(sum(sizes.values()))
    assert ((taken.slots.map(len) > 0) == (taken.taken > 0)).all()
    assert mixing.words_taken(docs.limit(0)).count() == 0


def test_every_stretch_of_the_mix_is_near_its_shares(spark):
    sizes = spark.range(600).selectExpr("id as row", "id as doc_id", "substr('abc', id % 3 + 1, 1) as source", "40L as size")
    mix = [r.source for r in mixing.mix_schedule(sizes, block=40).where("slot is not null").orderBy("slot").collect()]
    assert len(mix) == 600
    for first in range(600 - 64):
        counts = Counter(mix[first:first + 64])
        assert all(abs(counts[s] - 8 * weight) <= 5 for s, weight in zip("abc", mixing.WEIGHTS))


def test_the_mix_does_not_depend_on_how_the_table_is_parted(docs):
    taken = [{r.doc_id: (r.taken, tuple(r.slots)) for r in mixing.words_taken(docs.repartition(n, "text")).collect()} for n in (1, 7)]
    assert taken[0] == taken[1]


def test_targets_stop_at_three_times_a_source(spark):
    sizes = {"a": 10, "b": 4000, "c": 90, "d": 2500, None: 300}
    # By hand: a source above its limit gives the excess back, which is shared again by weight.
    weights, total = dict(zip(sizes, (5, 2, 1, 5, 2))), float(sum(sizes.values()))
    wanted, open_ = {}, dict(weights)
    while True:
        left = total - sum(wanted.values())
        over = {s: 3.0 * sizes[s] for s in open_ if left * open_[s] / sum(open_.values()) > 3 * sizes[s]}
        if not over:
            break
        wanted |= over
        open_ = {s: w for s, w in open_.items() if s not in over}
    wanted |= {s: left * w / sum(open_.values()) for s, w in open_.items()}
    rows = spark.createDataFrame([(i, s, n) for i, (s, n) in enumerate(sizes.items())], "row long, source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    assert found == pytest.approx(wanted) and found["a"] == 30 and found[None] == 900


def test_mixed_documents_stand_in_slot_order(docs):
    schedule = mixing.mix_schedule(mixing.document_sizes(docs, ["doc_id"])).where("slot is not null")
    wanted = schedule.groupBy("doc_id", "epoch").agg(F.min("slot").alias("slot")).orderBy("slot", "doc_id").collect()
    assert [r.doc_id for r in stages.mixed(docs).collect()] == [r.doc_id for r in wanted]


def test_url_rules(spark):
    urls = ["http://A.Example.NET/en/x?q#f", "http://example.net/en", "https://badexample.net/", "http://x.org/fr/", "http://net?/", "x", None,
            "ftp://example.com/de/http://net/", "http://example.com/DE/", "http://a.b.c.example.net/en/"]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls + urls[:2])], "page_id long, url string, path string")
    found = {r.page_id: (r.host, r.rule, r.verdict) for r in url_rules.judge_urls(pages, url_rules.rule_table(spark)).collect()}
    assert len(found) == 12 and found[0] == found[10] == ("a.example.net", "example.net/en/", "allow")
    assert [found[i][1] for i in range(1, 10)] == ["net/", "net/", "org/fr/", None, None, None, "example.com/de/", None, "example.net/en/"]
    assert found[5] == found[6] == ("", None, "allow") and found[2][2] == "block"


def test_repeated_strings_are_cut(docs, rows):
    found, seen = {r.doc_id: r for r in repeats.without_repeats(docs, ["doc_id", "path"]).collect()}, set()
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"1" * 100
            seen.add(data[i:i + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        r = found[doc_id]
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (
            len(data), len(data) - len(kept), len(re.findall(b"1+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    assert repeats.without_repeats(docs.limit(0), ["doc_id"]).count() == 0


def test_documents_may_have_columns_named_like_results(spark):
    say = lambda seed, n: " ".join(f"w{random.Random(seed * 1000 + i).randint(0, 10**6)}" for i in range(n))
    # Made-up texts with a passage in common.
    rows = [(i, f"{say(i, 60)} {say(0, 60)}", "en", "own", 7, [i], 8, f"s{i}") for i in range(1, 4)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, kept long, spans array<long>, n_bytes long, kept_sha256 string")
    for stage in STAGES:
        found = stage(docs)
        assert found.columns == docs.columns
        assert {(r.doc_id, r.kept, *r.spans, r.n_bytes, r.kept_sha256) for r in found.collect()} == {(i, 7, i, 8, f"s{i}") for i in range(1, 4)}
    cut = {r.doc_id: r for r in repeats.without_repeats(docs, docs.columns[:1] + ["spans", "kept"]).collect()}
    assert cut[1].kept == rows[0][1] and cut[3].n_removed >= len(say(0, 60)) and cut[3].spans == [3]


def test_maximal_repeats_have_all_occurrences():
    rng = random.Random(3)
    shared = bytes(rng.choices(range(97, 123), k=120))
    runs = [b"1" + shared + b"2", b"3" + shared + b"4", b"5" + shared[:110] + b"6"]
    found = {(size, tuple(sorted(zip(o.tolist(), at.tolist())))) for size, o, at in repeats.maximal_repeats(runs)}
    assert found == {(120, ((0, 1), (1, 1))), (110, ((0, 1), (1, 1), (2, 1)))}


@pytest.mark.parametrize("byte, rest", [(b"x", b"2" * 20), (b"\0", b"")])
def test_maximal_repeats_of_more_than_128_bytes(byte, rest):
    letters = bytes(random.Random(4).choices(range(97, 123), k=134))
    shared = letters[:130] + byte + letters[130:]
    # The second string parts from the others after 130 bytes, or ends there.
    runs = [shared + b"1" * 20, shared[:130] + rest, shared + b"3" * 20]
    found = {(size, tuple(sorted(o.tolist()))) for size, o, at in repeats.maximal_repeats(runs) if not at.any()}
    assert found == {(135, (0, 2)), (130, (0, 1, 2))}


@pytest.mark.parametrize("tasks", [1, 7])
def test_runs_around_a_frequent_passage_do_not_meet(tasks):
    say = lambda seed, n: "".join(random.Random(seed).choices("abcdefgh ", k=n))
    passage = say(0, 400)
    texts = [say(i, 150) + passage + say(-i, 5) + say(i % 3 + 900, 140) for i in range(1, 61)]
    table = pa.table({"doc_id": range(60), "text_id": range(60), "text": texts})
    parts = [table.slice(i * 60 // tasks, (i + 1) * 60 // tasks - i * 60 // tasks).combine_chunks() for i in range(tasks)]
    anchors = [b for part in parts for b in repeats._anchor_rows(1)(part.to_batches())]
    (found,) = repeats._repeated_anchors(10)(anchors)
    places = dict(zip(*(c.to_pylist() for c in found.columns)))
    runs = []
    for part in parts:
        cells = pa.array([[places[i]] for i in part["text_id"].to_pylist()], pa.list_(pa.binary()))
        runs += repeats._runs_to_compare(part.append_column("places", cells).to_batches())
    runs = pa.Table.from_batches(runs).sort_by("anchor")
    assert max(Counter(a for a, run in zip(runs["anchor"].to_pylist(), runs["run"].to_pylist()) if run).values()) <= 10
    gone = [bytearray(len(t)) for t in texts]
    for batch in repeats._repeats(runs.to_batches()):
        for row in batch.to_pylist():
            gone[row["doc_id"]][row["start"]:row["start"] + row["length"]] = b"1" * row["length"]
    seen = set()
    for text, marks in zip(texts, gone):
        wanted = bytearray(len(text))
        for i in range(len(text) - 99):
            if text[i:i + 100] in seen:
                wanted[i:i + 100] = b"1" * 100
            seen.add(text[i:i + 100])
        assert marks == wanted


def test_repeated_rows_and_missing_ids_lose_only_repeats(spark):
    say = lambda seed, n: "".join(random.Random(seed).choices("abcdefgh ", k=n))
    passage = say(1, 300)
    # Made-up texts. Ids 1 and 3 have repeated rows, 5 has two texts, and two ids are missing.
    rows = [(1, say(2, 50) + passage), (1, say(2, 50) + passage), (2, passage + say(3, 50)), (3, say(4, 200)), (3, say(4, 200)),
            (5, say(5, 900) + passage), (5, say(6, 120)), (None, say(7, 700) + say(8, 150)), (None, say(8, 150) + say(9, 20))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = Counter((r.doc_id, r.n_bytes, r.n_removed) for r in repeats.without_repeats(docs, ["doc_id"]).collect())
    missing = [{(None, 850, 150), (None, 170, 0)}, {(None, 850, 0), (None, 170, 150)}]
    assert {x for x in found if x[0] is None} in missing
    assert {x: n for x, n in found.items() if x[0]} == {(1, 350, 0): 2, (2, 350, 300): 1, (3, 200, 0): 2, (5, 1200, 300): 1, (5, 120, 0): 1}


def test_near_duplicates_match_brute_force(docs, rows):
    sets = {}
    for doc_id, text, *_ in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    found = {r.doc_id: (r.n_grams, r.component_id) for r in jaccard_join.near_duplicates(docs).collect()}
    assert found == {d: (len(s), group[d]) for d, s in sets.items()}
    assert jaccard_join.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("part", [4096, 5])
def test_links_that_the_first_product_misses(spark, monkeypatch, part):
    """Many variants of one text, most of them too different from each other, with a link here and there."""
    monkeypatch.setattr(jaccard_join, "PART", part)
    rng = random.Random(11)
    base, texts = [f"w{i}" for i in range(150)], []
    for i in range(60):
        words = list(base)
        for at in rng.sample(range(150), rng.choice([2, 4, 6, 8])):
            words[at] = f"v{i}n{at}"
        texts.append(words)
    sets = [{tuple(t[i:i + 5]) for i in range(146)} for t in texts]
    links = [(a, b) for a in range(60) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    group = list(range(60))
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert 2 < len(set(group)) < 60 and [r.component_id for r in sorted(found)] == group


def test_signatures_never_exceed_what_sets_do_not_share():
    rng = np.random.default_rng(4)
    for shared, own in [(0, 1), (90, 10), (500, 3000)]:
        x, y, z = (rng.integers(0, 1 << 63, n).astype(np.uint64) for n in (shared, own, own))
        bits = [np.frombuffer(jaccard_join.signature(np.concatenate([x, k])), np.uint8) for k in (y, z)]
        assert np.bitwise_count(bits[0] ^ bits[1]).sum() <= 2 * own


def test_repeated_rows_do_not_link_different_texts(spark):
    words = [f"w{i}" for i in range(104)]
    texts = [words, [*words[:93], *(f"x{i}" for i in range(11))]]  # 89 of 111 n-grams shared: just similar enough
    texts.append([f"z{i}" for i in range(104)])
    texts.append([*texts[2][:92], *(f"y{i}" for i in range(12))])  # 88 of 112: just not
    rows = sorted([(i, " ".join(t)) for i, t in enumerate(texts)] * 2)
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(0, 0), (0, 0), (1, 0), (1, 0), (2, 2), (2, 2), (3, 3), (3, 3)]


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).selectExpr("id as a", "id + 1 as b").repartition(7)
    assert {(r.node, r.component) for r in components(links).collect()} == {(i, 1) for i in range(2, 201)}


def changed_by_hand(old: str, new: str) -> tuple[int, int, int, int] | None:
    """First section and paragraph that differ, and how many paragraphs left and came."""
    def trimmed(a, b):
        head = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        tail = 0
        while tail < min(len(a), len(b)) - head and a[-1 - tail] == b[-1 - tail]:
            tail += 1
        return head, a[head:len(a) - tail], b[head:len(b) - tail]

    if old == new:
        return None
    above, *parts = trimmed(old.split("\n\n"), new.split("\n\n"))
    # A mark of its own stands for the empty line between two sections.
    head, gone, fresh = trimmed(*("\n/\n".join(p).split("\n") if p else [] for p in parts))
    return above + 1, head + 1, len(gone), len(fresh)


def test_fingerprints_tell_equality_and_locate_edits(spark):
    rng = random.Random(21)
    pairs = [(None, ""), ("", "a"), ("a\n\n", "a\n \n"), ("\n\n\na", "a"), ("One. Two.", "One. Two.\n"), ("x\n" * 3, "x\n" * 5)]
    for _ in range(60):  # made-up lines, few enough to repeat, with blank ones between
        lines = [rng.choice(["", " ", "é, b.", "c d", "e" * 90, "f; g"]) + "\n" for _ in range(rng.randint(1, 12))]
        edited, at = list(lines), rng.randrange(len(lines))
        match rng.randrange(4):
            case 0: edited.insert(at, "new\n")
            case 1: del edited[at]
            case 2: edited.insert(rng.randrange(len(lines)), edited.pop(at))
            case 3: edited[at] = "f; h\n"
        pairs.append(("".join(lines), "".join(edited)))
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, old string, new string").select(
        "i", *(merkle.fingerprint(F.col(c)).alias(c) for c in ("old", "new")))
    found = frame.select("*", merkle.change(F.col("old"), F.col("new")).alias("change"), merkle.likeness(F.col("old"), F.col("new")).alias("near"))
    for r in found.collect():
        old, new = (t or "" for t in pairs[r.i])
        assert (r.old == r.new) == (r.old[:64] == r.new[:64]) == (old == new) and 0 <= r.near <= 1
        assert (r.change and tuple(r.change)) == changed_by_hand(old, new), (old, new)


def test_likeness_of_fingerprints_is_their_share_of_common_phrases(spark):
    old, new = "First line here.\nSecond, longer line.\n\nNew part.", "First line here.\nSecond, edited line.\n\nNew part."
    frame = spark.createDataFrame([(old, new), (old, old), ("", old)], "a string, b string")
    found = frame.select(merkle.likeness(merkle.fingerprint(F.col("a")), merkle.fingerprint(F.col("b")))).collect()
    assert [r[0] for r in found] == [0.75, 1, 0]


def test_rollups_count_each_batch_once(spark):
    path = tempfile.mkdtemp() + "/ledger"
    changes = lambda *rows: spark.createDataFrame(list(rows), "source string, lang string, tokenizer string, before long, after long")
    load = changes(("a", "en", "v1", None, 10), ("a", "en", "v1", None, 5), (None, None, "v1", None, 3))
    assert rollups.commit_batch(load, path, "load") and not rollups.commit_batch(load, path, "load")
    assert rollups.commit_batch(changes(("a", "en", "v1", 10, 12), (None, None, "v1", 3, None)), path, "edit")
    assert [tuple(r) for r in rollups.totals(spark, path).collect()] == [("a", "en", "v1", 2, 17)]


def test_toxicity_chain_on_held_out_texts():
    rng = random.Random(8)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(500)]
    labels, texts = [], []
    for i in range(900):  # made-up toxic word: "grumbol"; poor texts are full of "zzz"
        toxic, poor = rng.random() < 0.3, rng.random() < 0.3
        labels.append((not poor, toxic))
        texts.append(" ".join(rng.sample([*rng.choices(words, k=60), *["Grumbol,"] * toxic, *["zzz"] * poor], 60 + toxic + poor)))
    known, labels = toxicity.word_sets(pa.array(texts[:600])), np.array(labels)
    models = toxicity.fit_chain(*known, labels[:600])
    words_, bounds = toxicity.word_sets(pa.array([*texts[600:], None]))
    quality_ = models[0].predict(words_, bounds, np.zeros((301, 0)))
    toxic = models[1].predict(words_, bounds, quality_[:, None])
    assert ((toxic[:300] > 0.5) == labels[600:, 1]).mean() > 0.98


def test_quality_counts_match_brute_force(docs, rows):
    found = {r.doc_id: r for r in quality.judge(quality.measure(docs.select("doc_id", "text", "lang"))).collect()}
    for doc_id, text, *_ in rows:
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        r = found[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def _divergence(p, q):
    p, q = [*p, max(0.0, 1 - sum(p))], [*q, max(0.0, 1 - sum(q))]
    part = lambda a, b: a * math.log2(2 * a / (a + b)) if a > 0 else 0.0
    return sum(part(a, b) + part(b, a) for a, b in zip(p, q)) / 2


def test_divergences_match_brute_force(docs, rows):
    found = {r.doc_id: r for r in quality.judge(quality.measure(docs.select("doc_id", "text", "lang"))).collect()}
    kinds = [str.islower, lambda c: c in " \t\n\r\f\v", str.isupper, lambda c: c in ".,;:'\"?!()-", str.isdecimal]
    texts = {(doc_id, lang): text for doc_id, text, lang, *_ in rows if text and lang}
    for language in {lang for _, lang in texts}:
        own = {doc_id: text for (doc_id, lang), text in texts.items() if lang == language}
        held = Counter(word for text in own.values() for word in set(WORD.findall(text)))
        common = sorted(held, key=lambda w: (-held[w], w.encode()))[:10]
        classes, shares = {}, {}
        for doc_id, text in own.items():
            counts = Counter(next((i for i, kind in enumerate(kinds) if kind(c)), 5) for c in text)
            classes[doc_id] = [counts[i] / len(text) for i in range(6)]
            if words := Counter(WORD.findall(text)):
                shares[doc_id] = [words[w] / words.total() for w in common]
        for doc_id, text in own.items():
            r, n = found[doc_id], len(WORD.findall(text))
            expected = []
            for least, bins in ((50, classes), (100, shares)):
                mean = [sum(column) / len(bins) for column in zip(*bins.values())]
                expected.append(_divergence(bins[doc_id], mean) if n >= least else None)
            assert [r.class_divergence, r.common_divergence] == [e if e is None else pytest.approx(e, abs=1e-9) for e in expected]
            assert r.kept == (not r.base_failed and all(e is None or e <= 0.06 for e in expected))


def test_operators_accept_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for stage in STAGES:
        assert stage(none).count() == 0
        assert stage(none).columns == none.columns
    assert huffman.encoded_documents(none, tokenizer_path(), tempfile.mkdtemp() + "/t").count() == 0
    assert packing.packed_pieces(none, tokenizer_path()).count() == 0
    assert mixing.words_taken(none).count() == 0
    assert url_rules.judge_urls(none.withColumnRenamed("text", "url"), url_rules.rule_table(spark)).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert toxicity.score(none, toxicity.train(none, labels)).count() == 0


def test_stages_keep_rows_with_nulls_and_repeated_ids(spark):
    say = lambda seed, n: " ".join(f"w{random.Random(seed * 1000 + i).randint(0, 10**6)}" for i in range(n))
    # Ids are unique but for 3, which a repeated row and a changed row share; one id is missing.
    rows = [(None, say(1, 90)), (2, None), (3, say(3, 80)), (3, say(3, 80)), (3, say(4, 70)), (5, ""), (6, say(6, 300))]
    docs = spark.createDataFrame([(i, t, None, None, 0, None, None, None) for i, t in rows], SCHEMA)
    ids = lambda df: sorted((r[0] or 0) for r in df.select("doc_id").collect())
    assert ids(stages.passing_quality(docs)) == [0, 3, 3, 3, 6]
    assert ids(stages.one_of_each_group(docs)) == [0, 2, 3, 3, 3, 5, 6]
    assert set(ids(stages.without_repeated_passages(docs))) >= {0, 3, 6}
    # One source is taken exactly once.
    assert ids(stages.mixed(docs)) == [0, 3, 3, 3, 6]
