"""Licence passages against a comparison of every window; the templates and texts are made up but for the MIT text."""

from __future__ import annotations

import random

import pytest

from leadlens.llm.licenses import SIMILARITY, TEMPLATES, Scanner


def brute_force(templates: dict[str, str], text: str) -> list[tuple[str, float, int, int]]:
    words = text.lower().split()
    pairs = list(zip(words, words[1:]))
    found = []
    for name, template in templates.items():
        own = template.lower().split()
        wanted, length = set(zip(own, own[1:])), len(own) - 1
        for first in range(len(pairs)):
            window = set(pairs[first:first + length])
            likeness = 2 * len(window & wanted) / (len(window) + len(wanted))
            if likeness >= SIMILARITY:
                found.append((-likeness, -length, first, name, min(first + length, len(pairs)) + 1))
    kept: list[tuple[str, float, int, int]] = []
    for likeness, _, first, name, end in sorted(found):
        if all(end <= a or first >= b for *_, a, b in kept):
            kept.append((name, -likeness, first, end))
    return kept


@pytest.mark.parametrize("seed", range(40))
def test_equals_comparison_of_all_windows(seed):
    pick = random.Random(seed)
    letters = "abcdefgh" if seed % 2 else "abcdefghijklmnopqrstuvwxyz"
    templates = {f"t{i}": " ".join(pick.choices(letters, k=pick.randint(2, 14))) for i in range(4)}
    parts = []
    for _ in range(pick.randint(0, 12)):
        part = pick.choice([*templates.values(), " ".join(pick.choices(letters, k=5)), "a b " * 6]).split()
        if pick.random() < 0.4:
            part[pick.randrange(len(part))] = "x"
        parts += part
    text = " ".join(parts)
    assert list(Scanner(templates).passages(text.encode())) == brute_force(templates, text)


def test_exact_text_after_many_repeats_and_twice():
    scanner = Scanner(TEMPLATES)
    noise = "the software " * 100
    found = list(scanner.passages(f"{noise} {TEMPLATES['MIT text']} {noise} {TEMPLATES['MIT text']}".encode()))
    assert [(name, likeness) for name, likeness, *_ in found] == [("MIT text", 1.0)] * 2
    assert found[0][2] == 200
