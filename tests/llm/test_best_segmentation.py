"""The codec's pieces against the best of all segmentations, found by a plain search."""

from __future__ import annotations

import random

import numpy as np

from hireflow.llm.unigram_codec import Codec


def best_total(text, worth, fallback):
    """The highest sum of scores over all ways to cut ``text`` into pieces and single bytes."""
    best = [0.0]
    for end in range(1, len(text) + 1):
        ways = [best[end - 1] + fallback]
        ways += [best[k] + worth[text[k:end]] for k in range(end) if text[k:end] in worth]
        best.append(max(ways))
    return best[-1]


def test_pieces_have_the_highest_total_score():
    """Made-up pieces over few letters, so that many segmentations compete; z and the accent need single bytes."""
    rng = random.Random(5)
    words = {"".join(rng.choice("abc") for _ in range(rng.randint(1, 5))).encode() for _ in range(40)}
    known = sorted(words | {b" " + w for w in list(words)[::2]} | {b" ", b"  ", "日".encode()})
    pieces = [bytes([c]) for c in range(256)] + known
    scores = np.array([0.0] * 256 + [-rng.uniform(1, 12) for _ in known])
    codec = Codec(pieces, scores, list(range(256)))
    worth = dict(zip(known, scores[256:].tolist(), strict=True))
    fallback = min(worth.values()) - 10

    texts = ["", " ", "a", "abc" * 200, "日本 é z"] + ["".join(rng.choice("aaabbbccc  zé日") for _ in range(rng.randrange(40))) for _ in range(300)]
    encoded = [t.encode() for t in texts]
    ids, first = codec.encode(encoded)
    for k, text in enumerate(encoded):
        own = ids[first[k] : first[k + 1]].tolist()
        marked = b" " + text if text else text
        assert b"".join(pieces[i] for i in own) == marked
        total = sum(fallback if i < 256 else scores[i] for i in own)
        assert abs(total - best_total(marked, worth, fallback)) < 1e-6, text
