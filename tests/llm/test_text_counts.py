"""Counts of words, symbols and repetition against a plain version."""

from __future__ import annotations

import random
import re
from collections import Counter

from hireflow.llm.ngram_quality import base_counts
from hireflow.llm.words import split_words

WORD = r"[^\x20\x09-\x0D]+"


def plain_counts(text):
    """(words, characters in words, symbols, repeated lines, words in repeated three-word windows)"""
    words = re.findall(WORD, text)
    triples = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    often = Counter(triples)
    hit = {k + j for k, triple in enumerate(triples) if often[triple] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit)


def test_base_counts_equal_a_plain_version():
    """Made-up texts with odd spaces, line ends, symbols, other scripts and many repeats."""
    rng = random.Random(3)
    parts = ["a", "b", "ab", "Ünï", "日本", "😀", "#", "<|>", " ", " ", "\0"]
    spaces = [" ", " ", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\x0b", "\x0c", "\x1c"]
    texts = ["", " ", "\n", "a", "a a a", "a a a a", "x\nx\n x\n\nx", "a b\r\na b\n", "a b c " * 40_000]
    texts += ["".join(rng.choice(parts) + rng.choice(spaces) for _ in range(rng.randrange(60))) for _ in range(600)]
    encoded = [t.encode() for t in texts]
    got = zip(*(c.tolist() for c in base_counts(encoded, split_words(encoded))), strict=True)
    for text, counts in zip(texts, got, strict=True):
        assert counts == plain_counts(text), repr(text[:200])
