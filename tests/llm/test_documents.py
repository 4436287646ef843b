"""Operators on documents, against plain versions on small tables and on odd rows."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from playmart.llm.language import identify_language, train_language_model
from playmart.llm.mixture import mix_sources, mixed_documents, source_targets
from playmart.llm.packing import _pack_groups, best_fit, pack_documents
from playmart.llm.quality import assess_quality
from playmart.llm.sampling import held_out
from playmart.llm.similarity_join import Bands, _signature_batches, _signatures, similar_documents
from playmart.llm.text import char_grams, slices
from playmart.llm.token_counts import attribute, line_tokens
from playmart.llm.tokens import default_vocabulary, load_encoder
from playmart.llm.toxicity import fit_label_model, toxicity, train_toxicity_model

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(texts: dict[int, str | None]) -> dict[int, int]:
    """Every pair compared."""
    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(texts)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in ids}


def test_groups_equal_those_of_comparing_every_pair(tables):
    docs = tables("documents")
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = similar_documents(docs).collect()
    assert {r.doc_id: r.component_id for r in got} == components(texts)
    assert all(r.n_shingles == len(shingles(texts[r.doc_id])) for r in got)


def test_texts_that_link_only_to_each_other_are_found_around_a_common_passage(spark):
    # Texts made up for this test: a passage of 80 words with one word changed in the first two, which
    # just link, and two words in the others, which link with nothing but share more with all.
    rnd, texts = random.Random(4), {}
    for d in range(60):
        own, at = [f"f4w{i}" for i in range(80)], rnd.randrange(5, 74)
        own[at] = f"f4d{d}x"
        if d > 1:
            own[at + 1] = f"f4d{d}y"
        texts[d] = " ".join(own)
    want = components(texts)
    assert want[1] == 0
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in similar_documents(docs).collect()} == want


def test_linked_sets_share_the_signatures_they_must():
    rnd, bands = np.random.default_rng(5), Bands(75)
    for n in range(12_000):
        size = int(rnd.integers(3, 17) if n < 10_000 else 17 * 1.004 ** (n - 10_000))
        union = rnd.integers(0, 1 << 63, size, np.uint64)
        apart = size - -(-3 * size // 4)  # as many as may lie in one set alone
        cut = int(rnd.integers(0, apart + 1))
        sets = [np.sort(union[cut:]), np.sort(np.concatenate((union[:cut], union[apart:])))]
        if not apart:
            continue  # equal sets need no signature
        signatures, owner, owners = _signatures(sets, bands)
        assert set(signatures[owner == 0].tolist()) and np.isin(
            signatures[np.isin(owner, [o for o, x in enumerate(owners) if x[0] == 0])], signatures[np.isin(owner, [o for o, x in enumerate(owners) if x[0] == 1])]
        ).any()
        for band in {b for _, b, _ in owners}:
            both = [(o, spare) for o, (_, b, spare) in enumerate(owners) if b == band]
            if len(both) == 2:
                assert np.isin(signatures[owner == both[0][0]], signatures[owner == both[1][0]]).sum() >= max(spare for _, spare in both)


def test_a_large_group_around_a_passage_compares_few_pairs(spark):
    # Texts made up for this test: 400 share a passage that is over half of each, and every tenth has a near copy.
    rnd, texts = random.Random(7), {}
    passage = [f"shared{i}" for i in range(60)]
    for d in range(400):
        own = passage + [f"own{d}x{i}" for i in range(45)]
        texts[d] = " ".join(own)
        if d % 10 == 0:
            own[rnd.randrange(70, 100)] = "changed"
            texts[1000 + d] = " ".join(own)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in similar_documents(docs).collect()}
    assert got == {d: d % 1000 if d >= 1000 else d for d in texts}


def test_signatures_of_copies_are_sent_once():
    def owners(texts: list[str]) -> int:
        batches = _signature_batches(5, 75, 1)(iter([pa.record_batch([pa.array(texts)], ["text"])] * 2))
        return sum(len(r["owners"]) for b in batches for r in b.to_pylist())

    text = " ".join(f"word{i}" for i in range(30))
    assert owners([text] * 50 + ["another"]) == owners([text, "another"]) == owners([text]) + owners(["another"])


def test_groups_of_odd_documents(spark, odd_documents):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(odd_documents).collect()}
    assert got[1] == (5, 1) and got[2] == (0, 2) and got[3] == (0, 3) and got[4] == (0, 4)
    assert got[6][1] == 5 and got[8] == (1, 8)
    assert similar_documents(odd_documents.limit(0)).count() == 0


def test_targets_share_what_full_sources_cannot_give(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 50)], "source string, size long")
    got = {r.source: r.target for r in source_targets(sizes, (5, 2, 1), 1.5, 2.0).collect()}
    # 390 words in all: a is full at 20, then null (weight 5) at 100; b and c share 270 by 2 to 1.
    assert got == pytest.approx({"a": 20, None: 100, "b": 180, "c": 90})


def test_mix_comes_near_its_targets(tables):
    taken, target = defaultdict(int), {}
    for r in mix_sources(tables("documents")).collect():
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert sum(taken.values()) == pytest.approx(sum(target.values()), rel=0.15)


def test_mixed_documents_repeat_whole_rows(odd_documents):
    copies = Counter()
    for r in mix_sources(odd_documents).collect():
        copies[r.doc_id] += r.copies
    mixed = mixed_documents(odd_documents)
    assert mixed.columns == odd_documents.columns
    assert Counter(r.doc_id for r in mixed.collect()) == +copies
    assert mixed_documents(odd_documents.limit(0)).count() == 0


def test_packed_pieces_rebuild_every_document(tables, odd_documents):
    encoder = load_encoder(default_vocabulary())
    for docs in (tables("documents"), odd_documents.dropDuplicates(["doc_id"])):
        texts = {r.doc_id: r.text or "" for r in docs.collect()}
        pieces, places = defaultdict(list), defaultdict(list)
        for r in pack_documents(docs, default_vocabulary(), with_ids=True).collect():
            assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
            pieces[r.doc_id].append((r.piece, r.start, bytes(r.ids)))
            places[r.sequence_id].append((r.offset, r.length))
        for i, text in texts.items():
            own = sorted(pieces[i])
            assert b"".join(p[2] for p in own) == encoder.encode(text) + bytes(4)
            assert [p[1] for p in own] == np.cumsum([0, *(len(p[2]) // 4 for p in own[:-1])]).tolist()
        for own in places.values():
            own.sort()
            assert [o for o, _ in own] == np.cumsum([0, *(n for _, n in own[:-1])]).tolist() and sum(n for _, n in own) <= 2048


def test_packed_corpus_holds_token_ids(spark, odd_documents):
    rows = corpus_pipeline.pack(spark, odd_documents.where("doc_id = 8"), "").collect()
    assert [bytes(r.ids) for r in rows] == [load_encoder(default_vocabulary()).encode("a") + bytes(4)]


def test_best_fit_keeps_few_sequences_open():
    sequences, offsets = best_fit([6, 5, 4, 5, 9, 1], 10, most_open=2)
    assert sequences == [0, 1, 0, 1, 2, 2] and offsets == [0, 0, 6, 5, 0, 9]


def test_packing_holds_one_batch_at_a_time():
    read = []

    def batches():
        for part, length in ((0, 6), (0, 4), (1, 5)):
            read.append(part)
            yield pa.record_batch({"part": [part], "length": [length]})

    placed = []
    for out in _pack_groups(10, 2)(batches()):
        placed += [(len(read), r["sequence_id"], r["offset"]) for r in out.to_pylist()]
    assert placed == [(1, 0, 0), (2, 0, 6), (3, 1 << 32, 0)]


def test_encoder_equals_the_reference_tokenizer(tables):
    tokenizers = pytest.importorskip("tokenizers")
    plain = tokenizers.Tokenizer.from_file(default_vocabulary().replace(".tiktoken", ".json"))
    encoder = load_encoder(default_vocabulary())
    odd = ["", " ", "a  b", "a \n b", " x ", "a\n\n b  ", "\u00a0 \u00a0x", "it's <|endoftext|>", "a  <|endoftext|><|endoftext|> b<|endoftext|", "a \t\n  "]
    for text in [r.text for r in tables("documents").limit(40).collect() if r.text] + odd:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_line_tokens_add_up(tables, odd_documents):
    encoder = load_encoder(default_vocabulary())
    for docs in (tables("documents"), odd_documents.dropDuplicates(["doc_id"])):
        total = Counter()
        for r in line_tokens(docs, default_vocabulary()).collect():
            total[r.doc_id] += r.n_tokens
        for r in docs.collect():
            assert total[r.doc_id] == len(encoder.encode("\n".join(x for x in (r.source, r.lang, r.text) if x is not None))) // 4


def test_a_crossing_token_goes_where_most_of_it_lies():
    assert attribute(np.array([2, 7, 9, 11]), np.array([0, 4, 8, 11])).tolist() == [1, 2, 1]


def test_quality_counts_equal_plain_ones(tables, odd_documents):
    labels = tables("labels")
    for docs in (tables("documents"), odd_documents.dropDuplicates(["doc_id"])):
        texts = {r.doc_id: r.text or "" for r in docs.collect()}
        for r in assess_quality(docs, labels).collect():
            text, words = texts[r.doc_id], WORD.findall(texts[r.doc_id])
            runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
            again = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
            lines = [x for x in text.split("\n") if WORD.search(x)]
            assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
            assert (r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
            assert r.base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words)) and not (r.kept and r.base_failed)


def test_quality_keeps_good_and_refuses_bad(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    judged = assess_quality(docs, labels.where(~held_out())).join(labels.where(held_out()), "doc_id").where("not base_failed")
    kept = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.98 and kept[0] < 0.05


def test_language_of_unseen_documents(tables, odd_documents):
    docs = tables("documents")
    model = train_language_model(docs.where(~held_out()))
    unseen = docs.where(held_out())
    told = identify_language(unseen, model).join(unseen.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in told) / len(told) > 0.95 and all(0 <= r.score <= 1 for r in told)
    odd = {r.doc_id: r.lang_pred for r in identify_language(odd_documents, model).collect()}
    assert odd[2] == odd[3] == odd[4] == odd[7] == "und" and odd[5] == "en"
    assert train_language_model(odd_documents.limit(0)) is None


def test_toxicity_of_unseen_documents(spark, data_dir, odd_documents):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    model = train_toxicity_model(docs, labels.where(~held_out()))
    scored = docs.select("doc_id", toxicity(docs["text"], model).alias("score")).join(labels.where(held_out()), "doc_id")
    flagged = {r.toxic: r.share for r in scored.groupBy("toxic").agg(F.avg((F.col("score") >= 0.5).cast("int")).alias("share")).collect()}
    assert flagged[1] > 0.8 and flagged[0] < 0.02
    spanish = scored.where("toxic = 1").join(docs.where("lang = 'es'").select("doc_id"), "doc_id").agg(F.avg((F.col("score") >= 0.5).cast("int"))).first()[0]
    assert spanish > 0.5  # few of the labelled toxic texts are Spanish
    assert all(0 <= r[0] < 0.5 for r in odd_documents.select(toxicity(odd_documents["text"], model)).collect())
    train_toxicity_model(odd_documents.limit(0), labels.limit(0))


def test_label_model_finds_the_toxic_class():
    votes = np.array([[0, 0, 0], [1, 0, 0], [1, 1, 0], [1, 1, 1]])
    posterior = fit_label_model(votes, np.array([900.0, 10, 40, 50]))
    assert posterior[0] < 0.05 and posterior[3] > 0.9


def test_pipeline_keeps_one_clean_document_of_each_group(spark, data_dir, tmp_path):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    (docs.union(docs.where("doc_id % 50 = 0")).repartition(4)).write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    unique = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert unique.columns == docs.columns
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert sorted(r.doc_id for r in unique.collect()) == sorted(set(components(texts).values()))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    bad = {r.doc_id for r in labels.where("toxic = 1 or quality = 0").collect()}
    kept = {r.doc_id for r in packed}
    assert all(len(r.ids) == 4 * r.length for r in packed) and len(kept & bad) < 0.1 * len(bad) and len(kept) > 0.4 * len(texts)


def test_letters_that_grow_leave_other_texts_alone():
    def grams(texts):
        (s,) = slices(pa.array(texts))
        found, bounds = char_grams(s, 3, 20)
        return [found[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]

    assert grams(["\u0130stanbul Abc", "HELLO"])[1] == grams(["HELLO"])[0] == grams(["hello"])[0]
