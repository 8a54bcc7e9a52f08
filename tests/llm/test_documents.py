"""Document operators against plain Python versions, on small made-up texts with odd rows among them."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridcast.llm import line_quality, mixing
from gridcast.llm import near_duplicates as near_duplicates_module
from gridcast.llm.components import components
from gridcast.llm.near_duplicates import near_duplicates
from gridcast.llm.pieces import PieceModel, best_sums, decode_texts, encode_texts, segmentation
from gridcast.llm.sharding import shard_documents, write_shards
from gridcast.llm.token_files import pack, read_token_files, unpack, write_token_files
from gridcast.llm.toxicity import find_toxic

SCHEMA = "doc_id long, text string, source string, bucket int, size string, shard string"


def _texts():
    """Random words; near copies of one text in many versions, exact copies, and odd texts."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdeé", k=draw.randint(1, 6)))
    texts = [" ".join(word() for _ in range(draw.randint(1, 90))) for _ in range(60)]
    base = [word() for _ in range(120)]
    for _ in range(40):
        copy = list(base)
        for _ in range(draw.randint(0, 6)):
            copy[draw.randrange(120)] = word()
        texts.append(" ".join(copy))
    return texts + texts[:12] + [None, "", " \n\t", "One two", "one TWO", "a b c d e", "x y z", "lone\n" * 30]


def _docs(spark, texts=None):
    texts = _texts() if texts is None else texts
    rows = [(k, t, None if k % 7 == 0 else f"s{k % 3}", 1, "x", "y") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def _groups(texts):
    sets, group = [_shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if sets[a] and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def test_near_duplicates_equal_brute_force(spark):
    texts = _texts()
    found = {r.doc_id: r for r in near_duplicates(_docs(spark)).collect()}
    assert [found[k].component_id for k in range(len(texts))] == _groups(texts)
    assert all(found[k].n_shingles == len(_shingles(t)) and found[k].kept == (found[k].component_id == k)
               for k, t in enumerate(texts))


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 140)] + [(7, 7), (5, 4), (200, 150)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert found == {k: 0 for k in range(31)} | {k: 100 for k in range(100, 140)} | {150: 150, 200: 150}


def test_repeated_text_counts(spark):
    line = "one two three four five six seven eight"
    texts = [f"{line}\n{line}\nnine", "a " * 30, None, "#1 é|<b>", " ".join(map(str, range(25)))]
    found = {r.doc_id: r for r in line_quality.judge_documents(_docs(spark, texts)).collect()}
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert [tuple(found[k][c] for c in columns) for k in range(5)] == [
        (17, 68, 0, 1, 16), (30, 30, 0, 0, 30), (0, 0, 0, 0, 0), (2, 7, 4, 0, 0), (25, 40, 0, 0, 0)]
    assert [found[k].kept for k in range(5)] == [False, False, False, False, True]


def test_repeated_windows_tell_cases_apart(spark):
    words = "One Two Three Four Five Six Seven Eight"
    found = {r.doc_id: r for r in line_quality.judge_documents(_docs(spark, [f"{words} x {words.lower()}", f"{words} x {words}"])).collect()}
    assert [found[k].n_repeat_words for k in (0, 1)] == [0, 16]


def test_lines_are_common_by_their_share_of_a_large_source(spark, monkeypatch):
    monkeypatch.setattr(line_quality, "MAX_LINE_DOCUMENTS", 3)
    monkeypatch.setattr(line_quality, "MAX_LINE_SHARE", 0.1)
    lines = spark.createDataFrame([("big", k % 10, k) for k in range(100)] + [("big", 77, k) for k in range(11)]
                                  + [("small", 5, k) for k in range(4)] + [("small", 6, k) for k in range(3)],
                                  "source string, line long, group long")
    assert {tuple(r) for r in line_quality.common_lines(lines).collect()} == {("big", 77), ("small", 5)}


def test_shared_lines_go_and_copies_stay(spark):
    draw = random.Random(1)
    words = lambda n: " ".join(str(draw.randrange(10**6)) for _ in range(n))
    note = words(12)
    own = [f"{words(30)}\n {note.upper()} \n{words(5)}" for _ in range(60)]
    depleted, copies = [f"{note}\n{note} \n{words(4)}"], [f"{words(25)}\n{words(9)}"] * 70
    docs = _docs(spark, own + depleted + copies).withColumn("source", F.lit("one"))
    kept = {r.doc_id: r.text for r in line_quality.keep_good_documents(docs).collect()}
    assert set(kept) == set(range(131)) - {60}
    assert kept[0] == "\n".join(own[0].split("\n")[::2]) and kept[100] == copies[0]


def test_lines_go_though_they_prevail_or_copies_share_them(spark):
    draw = random.Random(2)
    words = lambda n: " ".join(str(draw.randrange(10**6)) for _ in range(n))
    note, menu = words(60), words(10)
    depleted = [f"{note}\n{words(20)}" for _ in range(60)]
    own, copies = [f"{menu}\n{words(30)}" for _ in range(60)], [f"{menu}\n{words(40)}"] * 40
    docs = _docs(spark, depleted + own + copies).withColumn("source", F.lit("one"))
    kept = {r.doc_id: r.text for r in line_quality.keep_good_documents(docs).collect()}
    assert kept == {60 + k: t.split("\n")[1] for k, t in enumerate(own + copies)}


def test_mix_meets_its_targets(spark):
    rows = mixing.mix_documents(_docs(spark)).collect()
    taken, targets = Counter(), {}
    for r in rows:
        taken[r.source] += r.copies * r.size
        targets[r.source] = r.target
        assert 0 <= r.copies <= 2
    assert len(rows) == len(_texts()) and all(abs(taken[s] - targets[s]) <= 1 for s in targets)
    again = mixing.mix_documents(_docs(spark).repartition(3)).collect()
    assert {(r.doc_id, r.copies) for r in rows} == {(r.doc_id, r.copies) for r in again}


def test_long_and_short_documents_have_the_same_chance():
    draw = np.random.default_rng(8)
    lengths, counts = np.unique(draw.integers(1, 3000, 5000), return_counts=True)
    copies, taken = mixing.fit_lengths(lengths, counts, 0.4 * float(lengths @ counts))
    assert copies == 0 and taken @ lengths == round(0.4 * (lengths @ counts))
    fifths = np.array_split(np.arange(len(lengths)), 5)
    assert all(abs(taken[k].sum() / counts[k].sum() - 0.4) < 0.02 for k in fifths)


def test_stages_carry_columns_of_any_name(spark):
    docs = _docs(spark, [" ".join(f"{k}x{j}" for j in range(30)) for k in range(8)]).select(
        "*", *[F.lit(f"own {c}").alias(c) for c in ("toxic", "p_toxic", "removed_lines", "_row", "others", "a.b c")])
    labels = spark.createDataFrame([(k, k % 2, 0) for k in range(8)], "doc_id long, quality int, toxic int")
    with_labels = lambda *_: labels
    given = Counter(map(str, docs.collect()))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "read_corpus", with_labels)
        for _, stage in corpus_pipeline.STAGES[:3]:
            passed = stage(spark, docs, "")
            assert passed.columns == docs.columns and Counter(map(str, passed.collect())) == given
        mixed = corpus_pipeline.mixing(spark, docs, "")
        assert mixed.columns == docs.columns and set(map(str, mixed.collect())) <= set(given)


def test_stages_keep_rows_with_null_and_repeated_ids(spark):
    texts = [" ".join(f"{k}x{j}" for j in range(30)) for k in range(6)]
    rows = [(i, t, "one", 1, "x", "y") for i, t in zip((None, None, 1, 1, 2, 2), texts)] + [(2, texts[5], "one", 1, "x", "y")]
    docs = spark.createDataFrame(rows, SCHEMA)
    given = Counter((r.doc_id, r.text) for r in docs.collect())
    assert Counter((r.doc_id, r.text) for r in corpus_pipeline.quality_rules(spark, docs, "").collect()) == given
    mixed = Counter((r.doc_id, r.text) for r in corpus_pipeline.mixing(spark, docs, "").collect())
    assert sum(mixed.values()) in (10, 11) and all(given[k] <= n <= 2 * given[k] for k, n in mixed.items())
    assert set(mixed) == set(given)


def test_targets_share_what_a_full_source_leaves():
    assert mixing.source_targets({"b": 100, "a": 10, None: 100}) == pytest.approx({"a": 20, "b": 590 / 3 * 1, None: 295 / 3})


def test_budgets_are_filled_as_near_as_possible():
    draw = np.random.default_rng(2)
    for _ in range(60):
        lengths = draw.choice(np.arange(1, 30), 4, replace=False)
        counts, budget = draw.integers(0, 4, 4), int(draw.integers(0, 60))
        reach = {0}
        for length, count in zip(lengths, counts):
            reach = {r + k * length for r in reach for k in range(count + 1)}
        taken = mixing.fill_exactly(lengths, counts, budget)
        assert (taken <= counts).all()
        assert abs(taken @ lengths - budget) == min(abs(r - budget) for r in reach if r <= 2 * budget)


def test_shards_hold_the_mixture(spark, tmp_path):
    rows, texts = shard_documents(_docs(spark), 4).collect(), _texts()
    slots, mixture = defaultdict(list), defaultdict(Counter)
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
        slots[r.shard].append(r.slot)
        mixture[r.source][r.shard] += 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(max(m.values()) - min(m[k] for k in range(4)) <= 1 for m in mixture.values())
    write_shards(_docs(spark).drop("shard"), str(tmp_path / "shards"), 4)
    assert spark.read.parquet(str(tmp_path / "shards")).groupBy("shard").count().count() == 4


def test_pieces_decode_to_the_text(spark):
    rows = decode_texts(encode_texts(_docs(spark))).collect()
    assert len(rows) == len(_texts())
    for r in rows:
        assert r.decoded == r.text and (r.scores is None or r.scores == sorted(r.scores, reverse=True))


def test_every_segmentation_decodes_to_the_text(spark):
    rows = encode_texts(_docs(spark))
    found = [decode_texts(rows.withColumn("pieces", segmentation(k))).collect() for k in (1, 2, 3)]
    seen = defaultdict(set)
    for k, r in ((k, r) for k, part in enumerate(found) for r in part if r.scores and k < len(r.scores)):
        assert r.decoded == r.text
        seen[r.doc_id].add(tuple(r.pieces))
    assert all(len(seen[r.doc_id]) == len(r.scores) for r in found[0] if r.scores)
    assert max(map(len, seen.values())) == 3


def test_segmentations_are_the_best(spark):
    import os

    model = PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    known = {p: model.matches.get(p) for p in model.matches}

    def every(text):
        if not text:
            return [0.0]
        return [known[text[:k]][1] + s for k in range(1, len(text) + 1) if text[:k] in known for s in every(text[k:])]

    for unit in ("▁thatble", "▁,a", "▁▁the", "▁ébon"):
        assert [s for s, _ in model.segmentations(unit, 4)] == pytest.approx(sorted(every(unit), reverse=True)[:4])
    scores = -np.sort(np.random.default_rng(0).random((5, 3)), axis=1)
    sums = sorted((sum(x) for x in np.array(np.meshgrid(*scores)).reshape(5, -1).T), reverse=True)
    best = best_sums(scores, 3)
    assert [s for s, _ in best] == pytest.approx(sums[:3])
    assert [sum(scores[k, c.get(k, 0)] for k in range(5)) for _, c in best] == pytest.approx(sums[:3])


def test_search_leaves_out_what_cannot_be_among_the_best(monkeypatch):
    import os

    from gridcast.llm import pieces

    model, pushed, push = PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")), [], pieces.heapq.heappush
    monkeypatch.setattr(pieces.heapq, "heappush", lambda heap, entry: pushed.append(entry) or push(heap, entry))
    text = "".join(random.Random(7).choices("etaoinshr", k=300))
    assert len(model.segmentations(text, 3)) == 3
    assert len(pushed) < 100


def test_long_texts_without_spaces_are_segmented_quickly():
    import os
    import time

    model, start = PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")), time.monotonic()
    text = "".join(random.Random(7).choices("etaoinshr", k=200_000))
    found = model.segmentations(text, 3)
    assert time.monotonic() - start < 30 and len(found) == 3
    assert all(model.decode(np.array(ids)) == text[1:] for _, ids in found)


def test_token_files_hold_what_the_tokenizer_gives(spark, tmp_path):
    import os

    from tokenizers import Tokenizer

    texts = _texts() + ["it's <|endoftext|> É ΣΑΣ İi", "x..y,, z!?*a 12", "VALİLİĞİ. İ, aİ!"]
    write_token_files(_docs(spark, texts), str(tmp_path / "tokens"))
    found = {r.doc_id: r for r in read_token_files(spark, str(tmp_path / "tokens")).collect()}
    whole, at = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), 0
    for k, text in enumerate(texts):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [2]
        assert (found[k].start, np.frombuffer(found[k].ids, "<u4").tolist()) == (at, ids)
        at += len(ids)
    for ids in (np.zeros(0, np.uint32), np.arange(70_000, dtype=np.uint32)):
        by_rank, control, data = pack(ids)
        assert (unpack(by_rank, control, data, len(ids)) == ids).all()


def test_toxic_texts_are_found_among_unseen_ones(spark):
    draw = random.Random(5)
    plain = lambda: [draw.choice("red blue tree house river stone cloud bread".split()) for _ in range(40)]
    texts = [plain() + (["vile" + draw.choice("abc")] if k % 4 == 0 else []) for k in range(400)]  # made-up insult
    docs = _docs(spark, [" ".join(t) for t in texts])
    labels = spark.createDataFrame([(k, 1, int(k % 4 == 0)) for k in range(300)], "doc_id long, quality int, toxic int")
    assert {r.doc_id for r in find_toxic(docs, labels).where("toxic").collect()} == set(range(0, 400, 4))


@pytest.mark.parametrize("operator", [near_duplicates, line_quality.judge_documents, mixing.mix_documents,
                                      shard_documents, encode_texts])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(_docs(spark).limit(0)).count() == 0


def test_large_buckets_are_compared_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates_module, "BLOCK", 3)
    monkeypatch.setattr(near_duplicates_module, "SLICE", 5)
    test_near_duplicates_equal_brute_force(spark)
