"""Conversation prefixes, spelling variants and sequences of power-of-two lengths."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

from playmart.llm.conversation_trie import conversation_trie, gather_turns
from playmart.llm.length_buckets import binary_lengths, cut_to_buckets, write_buckets
from playmart.llm.spelling import count_words, spelling_variants
from playmart.llm.tokens import default_vocabulary, load_encoder

TURNS = "conv_id long, turns array<struct<role string, text string>>, node string, depth int"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> dict[tuple[int, int], tuple]:
    members, children, ends = defaultdict(set), defaultdict(set), defaultdict(list)
    for i, turns in sorted(conversations.items()):
        path = tuple(turns)
        for d in range(len(path) + 1):
            members[path[:d]].add(i)
            if d:
                children[path[: d - 1]].add(path[:d])
        ends[path].append(i)
    leaves, saved = Counter(), Counter()
    for path in members:
        for d in range(len(path) + 1):
            leaves[path[:d]] += path not in children
            saved[path[:d]] += (len(members[path]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
    return {
        (min(own), len(path)): (
            min(members[path[:-1]]) if path else None, len(own), len(children[path]) if path in children else 0, leaves[path], saved[path],
            hashlib.sha256(",".join(map(str, ends[path])).encode()).hexdigest() if path in ends else hashlib.sha256().hexdigest(),
        )
        for path, own in members.items()
    }


def trie_of(conversations) -> dict[tuple[int, int], tuple]:
    rows = conversation_trie(conversations).collect()
    got = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_words, r.ends_sha256) for r in rows}
    assert len(got) == len(rows)
    return got


def test_trie_equals_one_built_in_memory(spark):
    # Turns made up for this test: one letter each, so that many conversations share their first ones.
    made = {i: [(("user", "bot")[k % 2], "abc d"[(i * 7919 >> k) % (2 + k % 3)] * (1 + k % 2)) for k in range(i % 11)] for i in range(300)}
    made |= {100_000 * i: [("user", "same"), ("bot", "answer to all")] for i in range(1, 60)}
    made |= {-5: [], 7_000_001: [("user", "long")] * 90, 7_000_002: [("user", "long")] * 85 + [("bot", "x y z")]}
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in made.items()], TURNS)
    assert trie_of(table) == plain_trie(made)
    odd = spark.createDataFrame([(3, None, "x", 1), (2, [(None, None)], "x", 1), (4, [("", "")], "x", 1)], TURNS)
    assert trie_of(odd) == plain_trie({3: [], 2: [("", "")], 4: [("", "")]})
    assert trie_of(table.limit(0)) == {}


def test_turns_come_in_order(spark, tables):
    # Turns made up for this test.
    rows = [(1, 2, "b", "late"), (1, None, None, "first"), (1, 0, "a", None), (1, 2, "b", "late")]
    got = gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    assert [tuple(t) for t in got.turns] == [("", "first"), ("a", ""), ("b", "late"), ("b", "late")]
    table = tables("conversations")
    turns = defaultdict(list)
    for r in sorted(table.collect(), key=lambda r: r.turn):
        turns[r.conv_id].append((r.role, r.text))
    assert trie_of(gather_turns(table)) == plain_trie(turns)


def one_edit(word: str, alphabet: str) -> set[str]:
    cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + b[1:] for a, b in cut if b} | {a + c + b[k:] for a, b in cut for c in alphabet for k in (0, 1)} - {word}


def test_variants_equal_those_of_all_edits(spark, tables, odd_documents):
    # Misspellings made up for this test.
    texts = ["Balloon " * 300, "baloon BALLON balloom " * 9, "ballloon xballoon " * 6, "aaaaaa aaaaaaa aaaaaaaa " * 5, "straße Straßé éclair Éclair " * 7, "ballons " * 45, None, ""]
    made = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    for docs in (made, odd_documents, tables("documents")):
        count = Counter()
        for r in docs.collect():
            runs = re.findall("[A-Za-zÀ-ÿ]+", r.text or "")
            count.update("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run) for run in runs)
        words = {w: n for w, n in count.items() if len(w) >= 6 and n >= 5}
        alphabet = "".join(set("".join(words)))
        form, near = {}, {}
        for w in words:
            own = [x for x in one_edit(w, alphabet) if x in words]
            near[w] = len(own)
            best = min(own, key=lambda x: (-words[x], x), default=None)
            form[w] = best if best and words[best] >= 5 * words[w] else None
        rows = spelling_variants(docs).collect()
        assert {r.word: (r.n, r.n_near, r.form, r.form_n) for r in rows} == {w: (n, near[w], form[w], words.get(form[w])) for w, n in words.items()} and len(rows) == len(words)
        for r in rows:
            root = r.word
            while form[root]:
                root = form[root]
            assert r.root == root
    assert {r.root for r in spelling_variants(made).where("word = 'ballons'").collect()} == {"ballons"}
    assert count_words(made.limit(0)).count() == spelling_variants(made.limit(0)).count() == 0


def test_pieces_have_binary_lengths(tables, odd_documents, tmp_path):
    assert binary_lengths(2 * 16 + 13, 16) == [16, 16, 8, 4, 1] and binary_lengths(1, 1) == [1]
    encoder = load_encoder(default_vocabulary())
    for docs in (tables("documents"), odd_documents.dropDuplicates(["doc_id"]), odd_documents.limit(0)):
        pieces, sequences = defaultdict(list), set()
        for r in cut_to_buckets(docs, default_vocabulary(), with_ids=True).collect():
            assert r.length & (r.length - 1) == r.offset == 0 and r.length <= 1024 and len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32
            assert r.sequence_id not in sequences
            sequences.add(r.sequence_id)
            pieces[r.doc_id].append((r.start, bytes(r.ids), r.doc_tokens))
        for r in docs.collect():
            own = sorted(pieces.pop(r.doc_id))
            whole = b"".join(p[1] for p in own)
            assert whole == encoder.encode(r.text or "") + bytes(4) and {p[2] for p in own} == {len(whole) // 4}
            assert len(own) == (len(whole) // 4 >> 10) + (len(whole) // 4 % 1024).bit_count()
        assert not pieces
    with pytest.raises(ValueError):
        cut_to_buckets(docs, default_vocabulary(), longest=1000)


def test_each_length_has_its_folder(spark, odd_documents, tmp_path):
    pieces = cut_to_buckets(odd_documents, default_vocabulary())
    write_buckets(pieces, f"{tmp_path}/sequences")
    assert spark.read.parquet(f"{tmp_path}/sequences/length=1").count() == pieces.where("length = 1").count() > 0
