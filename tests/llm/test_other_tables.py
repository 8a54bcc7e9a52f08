"""Conversations, pages and vectors, on small made-up rows."""

from __future__ import annotations

import hashlib
import os

import numpy as np
from tokenizers import Tokenizer

from gridcast.llm import chat
from gridcast.llm.language import identify_languages
from gridcast.llm.vector_search import nearest_neighbours


def test_control_strings_survive_formatting():
    for text in ("<|im_end|>", "<\\|x", "<\\\\|", "<", "a\\|b<|", ""):
        assert chat.unescape(chat.escape(text)) == text and "<|" not in chat.escape(text)
        turns = [{"role": "as\\n\n" + text, "text": text, "repeated": False}]
        assert chat.read_window(chat.format_window(turns)[0]) == [(turns[0]["role"], text)]


def test_long_conversations_come_back_whole(spark, monkeypatch):
    monkeypatch.setattr(chat, "SPAN_TOKENS", 60)
    monkeypatch.setattr(chat, "HISTORY_TOKENS", 20)
    # made-up turns
    turns = [(1, k, "system" if k == 0 else ("user", "assistant")[k % 2], f"<|im_end|> {k} " + "w " * (k % 13)) for k in range(80)]
    turns += [(2, None, None, None), (2, 0, "assistant", "one"), (2, 0, "assistant", "one"), (3, 5, "user", "long " * 500)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat.format_conversations(rows)
    first = windows.where("conv_id = 1").collect()
    assert len(first) > 5 and all(chat.read_window(w.text)[0][0] == "system" for w in first)
    found = {r.conv_id: r for r in chat.conversation_digests(windows).collect()}
    for conv in (1, 2, 3):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        spoken = "".join(t for r, t in own if r == "assistant")
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert (found[conv].n_turns, found[conv].turns_sha256) == (len(own), digest("".join(f"{r}\n{t}\n" for r, t in own)))
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(spoken), digest(spoken))


def _tokens(role, text):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return sum(len(whole.encode(t, add_special_tokens=False).ids) for t in (role, text)) + chat.MARKER_TOKENS


def test_windows_keep_to_the_budget_in_tokens(spark, monkeypatch):
    monkeypatch.setattr(chat, "SPAN_TOKENS", 120)
    # made-up turns without white space
    turns = [(1, k, ("user", "assistant")[k % 2], f"x{k}=f(a[{k}],b);" * 2) for k in range(40)]
    windows = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    new = [chat.read_window(w.text)[w.context_turns:] for w in windows]
    assert sum(map(len, new)) == 40 and max(map(len, new)) > 1
    assert all(sum(_tokens(*turn) for turn in own) <= 120 for own in new)


def test_windows_begin_with_all_turns_that_fit_the_history(spark, monkeypatch):
    monkeypatch.setattr(chat, "SPAN_TOKENS", 60)
    monkeypatch.setattr(chat, "HISTORY_TOKENS", 40)
    # made-up turns
    turns = [("system" if k == 0 else ("user", "assistant")[k % 2], f"{k} " + "w " * (k * 7 % 11)) for k in range(60)]
    rows = spark.createDataFrame([(1, k, *t) for k, t in enumerate(turns)], "conv_id long, turn long, role string, text string")
    first, at = np.cumsum([0] + [_tokens(*t) for t in turns]), 0
    for w in sorted(chat.format_conversations(rows).collect(), key=lambda w: w.window):
        found = chat.read_window(w.text)
        history = [turns[k] for k in range(at) if k == 0 or first[at] - first[k] <= 40]
        assert found[:w.context_turns] == history
        at += len(found) - w.context_turns
    assert at == 60


def test_neighbours_against_brute_force(spark):
    draw = np.random.default_rng(4)
    points = draw.normal(size=(600, 8))
    points[300:400] = points[0]
    rows = [(k, p.tolist()) for k, p in enumerate(points)]
    odd = [(1000, None), (1100, [0.0] * 8), (1200, [float("nan")] * 8), (1300, [None] * 8), (1400, [1.0]), (0, rows[0][1])]
    found = nearest_neighbours(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), "vec_id % 50 = 0").collect()
    near = {q: [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] for q in range(0, 600, 50)}
    hits = 0
    for q in near:
        far = np.sqrt(((points - points[q]) ** 2).sum(1))
        far[q] = np.inf
        hits += len({*np.lexsort((np.arange(600), far))[:10].tolist()} & {*near[q]})
    assert near[0] == list(range(300, 310)) and hits >= 0.9 * 120 and {r.query_id for r in found} == {*near}


def test_repeats_of_one_vector_cost_no_recall(spark):
    points = np.random.default_rng(6).normal(size=(2000, 64))
    points[1::3] = points[1]
    rows = spark.createDataFrame([(k, p.tolist()) for k, p in enumerate(points)], "vec_id long, embedding array<double>")
    found, hits, queries = nearest_neighbours(rows, "vec_id % 30 = 0").collect(), 0, range(0, 2000, 30)
    for q in queries:
        far = np.sqrt(((points - points[q]) ** 2).sum(1))
        far[q] = np.inf
        hits += len({*np.lexsort((np.arange(2000), far))[:10].tolist()} & {r.vec_id for r in found if r.query_id == q})
    assert hits >= 0.9 * 10 * len(queries)


def test_small_tables_give_all_neighbours(spark):
    for n in (2, 8, 15):
        points = np.random.default_rng(n).normal(size=(n, 16))
        rows = spark.createDataFrame([(k, p.tolist()) for k, p in enumerate(points)], "vec_id long, embedding array<double>")
        found = nearest_neighbours(rows, "true").groupBy("query_id").count().collect()
        assert {r.query_id: r["count"] for r in found} == {k: min(10, n - 1) for k in range(n)}


def test_evidence_for_a_language_adds_up(spark):
    # made-up languages
    docs = spark.createDataFrame([(k, ("aa", "bb")[k % 2], ("lorem ipsum dolor ", "xyzzy quux plugh ")[k % 2] * 9) for k in range(40)],
                                 "doc_id long, lang string, text string")
    page = lambda lang, text: f"<html lang='{lang}'><script>xyzzy</script><p>{text}</p>"
    rows = [(k, f"http://a.one/{k}", page("aa", "lorem dolor ipsum")) for k in range(20)]
    rows += [(k, f"http://b.two/{k}", page("bb", "quux plugh xyzzy")) for k in range(20, 40)]
    rows += [(40, "http://a.one/x", page("aa", "")), (41, "http://b.two/x", None), (42, None, page("aa", "plugh quux xyzzy quux"))]
    found = {r.page_id: r for r in identify_languages(spark.createDataFrame(rows, "page_id long, url string, html string"), docs).collect()}
    assert [found[k].lang for k in (0, 20, 40, 41, 42)] == ["aa", "bb", "aa", "bb", "bb"]
    assert len(found) == 43 and all(0.5 <= r.probability <= 1 for r in found.values())
    assert identify_languages(spark.createDataFrame(rows, "page_id long, url string, html string"), docs.limit(0)).count() == 43
