"""Made-up sentences for the tests."""

from __future__ import annotations

import random

SYLLABLES = ("ka", "lo", "mi", "ter", "un", "sol", "be", "dra", "fi", "gon")


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))
