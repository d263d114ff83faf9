"""Phrases against counts over all runs of words; all texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

from leadlens.llm import phrases

DOCS = "doc_id long, text string, lang string, phrase int, n int"


def brute_force(rows, frequent, listed):
    counts, totals = {}, Counter()
    for _, text, lang, *_ in rows:
        own = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            own.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = []
    for lang, own in counts.items():
        candidates = {phrase: a for phrase, a in own.items() if a >= frequent and len(phrase) > 1}
        scored = []
        for phrase, a in candidates.items():
            if any(len(longer) > len(phrase) and 100 * more >= 80 * a and any(
                    longer[i:i + len(phrase)] == phrase for i in range(len(longer))) for longer, more in candidates.items()):
                continue
            score, _, l, r = min((2000000 * a // (own[phrase[:k]] + own[phrase[k:]]), k, own[phrase[:k]], own[phrase[k:]])
                                 for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        found += [(lang, rank, text.decode(), -a, l, r, totals[lang], -score)
                  for rank, (score, a, text, l, r) in enumerate(sorted(scored)[:listed], 1)]
    return found


def texts(seed: int, count: int) -> list[str]:
    pick = random.Random(seed)
    parts = ["the Red fox", "é au lait", "so on and", "A", "b", "c", "runs", "a b", "naïve.Test", "x\x0by", "tab\tbed"]
    return ["".join(pick.choice(parts) + pick.choice([" ", " ", "  ", ", ", "\n", "! "]) for _ in range(pick.randint(0, 40)))
            for _ in range(count)]


def test_equals_counts_over_all_runs(spark, monkeypatch):
    monkeypatch.setattr(phrases, "COUNTED_TOGETHER", 500)
    rows = [(i, text, ["en", "fr", None][i % 3], 0, 0) for i, text in enumerate(texts(4, 120))]
    rows += [(500, None, "en", 0, 0), (501, "", "es", 0, 0), (502, " . ", None, 0, 0), (None, "a b " * 3000, "de", 0, 0)]
    rows += rows[:5]
    for frequent, listed in ((5, 2000), (30, 7)):
        found = phrases.collocations(spark.createDataFrame(rows, DOCS), frequent, listed)
        assert sorted(map(tuple, found.collect())) == sorted(brute_force(rows, frequent, listed))


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCS)).collect() == []
