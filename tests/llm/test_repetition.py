"""Periodic runs and phrases against plain Python versions, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from gridcast.llm.collocations import collocations
from gridcast.llm.periodic_runs import find_runs, periodic_runs, run_digests
from gridcast.llm.repeated_passages import remove_repeated_passages
from gridcast.llm.words import mix


def _plain_runs(words, shortest=4):
    """Every longest stretch that keeps a period for two periods or more, with its smallest one."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i < len(words) - period and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i - start >= period and i + period - start >= shortest:
                    found.setdefault((start, i + period), period)
                start = None
    return sorted((a, b, p) for (a, b), p in found.items())


def _repetitive(draw):
    """Random symbols, much of them repeated with changing periods."""
    symbols = []
    while len(symbols) < draw.randint(1, 250):
        unit = [draw.randrange(draw.choice([1, 2, 3, 9])) for _ in range(draw.choice([1, 2, 3, 5, 9, 17, 40]))]
        symbols += (unit * 30)[:draw.randint(1, 150)]
        if draw.random() < 0.5:
            symbols += symbols[-draw.randint(1, len(symbols)):]
    return symbols[:400]


def test_all_runs_are_found():
    draw = random.Random(1)
    nested = ([1, 1, 0, 1, 0] * 20 + [1, 1, 0]) * 2 + [1]
    for symbols in [nested, [0], [0] * 300, *(_repetitive(draw) for _ in range(300))]:
        codes = mix(np.array(symbols + [99], np.uint64))
        assert list(map(tuple, find_runs(codes, len(symbols)).tolist())) == _plain_runs(symbols)


def test_runs_of_texts_with_odd_rows(spark):
    draw = random.Random(2)
    texts = [" \n".join(f"é{s}" for s in _repetitive(draw)) for _ in range(40)]
    texts += texts[:3] + [None, "", " \t", "one", "a b " * 30000]
    rows = [(None if k == 5 else k % 45, t, "x", k) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words long").repartition(3)
    found = Counter((r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.collapsed) for r in periodic_runs(docs).collect())
    expected = Counter()
    for k, text, *_ in rows:
        words = (text or "").split()
        runs = [(0, 60000, 2)] if len(words) == 60000 else [(a, b - a, p) for a, b, p in _plain_runs(words, 12)]
        gone = {i for a, n, p in runs for i in range(a + p, a + n)}
        expected[k, len(words), tuple(runs), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    assert found == expected
    digest = run_digests(periodic_runs(docs)).where("length = 60000").first()
    assert (digest.n_runs, digest.start, digest.period, digest.exponent_milli) == (1, 0, 2, 30_000_000)
    assert periodic_runs(docs.limit(0)).count() == 0


def _plain_collocations(rows, least, most):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    result = {}
    for lang, n in total.items():
        count = counts[lang]
        often = {p: a for p, a in count.items() if a >= least and len(p) > 1}
        inner = {p[i:i + k] for p in often for k in range(2, len(p)) for i in range(len(p) - k + 1)
                 if often[p] >= count[p[i:i + k]]}
        found = []
        for p, a in often.items():
            if p not in inner:
                cuts = [(1000 * a * n // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:most], 1):
            result[lang, rank] = (phrase.decode(), -a, l, r, n, -score)
    return result


def test_collocations_equal_plain_counts(spark):
    draw = random.Random(3)
    words = ["The", "the", "cat", "É", "é", "sat", "on", "mat", "x"]
    phrases = ["new york city", "New  York\tCity", "ad hoc", "a b c d e f"]
    text = lambda: "".join(draw.choice(words + phrases) + draw.choice([" ", " ", " ", "  ", ", ", "\n", "."]) for _ in range(60))
    rows = [(draw.choice(["en", "fr", None]), text()) for _ in range(80)]
    rows += rows[:5] + [("en", None), (None, ""), ("de", "one"), ("en", "the cat " * 5000)]
    docs = spark.createDataFrame([(*r, "y") for r in rows], "lang string, text string, phrase string").repartition(4)
    for least, most in ((6, 2000), (3, 7)):
        found = {(r["lang"], r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in collocations(docs, least, most).collect()}
        assert found == _plain_collocations(rows, least, most)
    assert collocations(docs.limit(0)).count() == 0


def _plain_removal(texts, size):
    """Which bytes of each text lie in a string that starts in more than one place."""
    raw = [(t or "").encode() for t in texts]
    count = Counter(r[i:i + size] for r in raw for i in range(len(r) - size + 1))
    result = []
    for r in raw:
        gone = [False] * len(r)
        for i in range(len(r) - size + 1):
            if count[r[i:i + size]] > 1:
                gone[i:i + size] = [True] * size
        edges = [i for i in range(len(r) + 1) if (i > 0 and gone[i - 1]) != (i < len(r) and gone[i])]
        result.append((len(r), tuple(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(r, gone) if not g)))
    return result


def test_repeated_passages_equal_plain_search(spark):
    draw = random.Random(4)
    text = lambda n: "".join(draw.choices("abcdé ", k=n))
    shared = [text(n) for n in (150, 201, 230, 300, 900)]
    texts = [text(draw.randint(0, 400)) + draw.choice(shared)[draw.randint(0, 30):] + text(draw.randint(0, 200)) for _ in range(120)]
    texts += [t[:k] + "x" + t[k:] for t in texts[:20] for k in (draw.randint(0, len(t)),)]
    texts += [text(500), "ab" * 300, "a" * 199, "b" * 200, "c" * 201, "q" * 3000, None, "", "short", texts[3], texts[3]]
    texts += [shared[3] + "é" + shared[3]]
    rows = [(None if k == 7 else k % 140, t, "x", k) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, first long").repartition(5)
    found = Counter((r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept)) for r in remove_repeated_passages(docs).collect())
    assert found == Counter((row[0], *x) for row, x in zip(rows, _plain_removal(texts, 200)))
    assert remove_repeated_passages(docs.limit(0)).count() == 0
