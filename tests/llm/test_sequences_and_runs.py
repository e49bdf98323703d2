"""Packed sequences, differences between sources and periodic runs against plain
versions of their rules, on rows made up for the tests."""

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from dealerlake.llm import packing, repeat_runs, source_audit
from dealerlake.llm.words import mix


def test_packing_cuts_few_documents():
    lengths = np.random.default_rng(3).integers(1, 9000, 3000).tolist()
    sequences, rest = packing.pack(lengths, last=False)
    assert sum(w for w, _ in sequences) + sum(lengths[d] - start for d, start in rest) == sum(lengths)
    assert all(w in packing.WINDOWS and sum(n for *_, n in pieces) == w for w, pieces in sequences)
    # Each sequence cuts at most one document to be full.
    assert sum(len(pieces) for _, pieces in sequences) <= len(lengths) + len(sequences)
    work = defaultdict(list)
    for (window, pieces), step in zip(sequences, packing.deal_steps(sequences)):
        work[step].append((window, sum(n * n for *_, n in pieces)))
    assert all(len({w for w, _ in s}) == 1 and sum(w for w, _ in s) <= packing.STEP_WINDOWS * 4096 for s in work.values())
    longest = [sum(n for _, n in s) for s in work.values() if s[0][0] == 4096]
    assert max(longest) < 1.3 * min(longest)


def test_galloping_finds_all():
    chance = random.Random(1)
    for _ in range(200):
        few, many = (np.unique([chance.randrange(3000) for _ in range(chance.randrange(1, 900))]) for _ in range(2))
        want = [many.tolist().index(x) if x in many else -1 for x in few]
        assert source_audit.intersect(few, many, run=chance.choice([1, 7, 256])).tolist() == want
    none = np.zeros(0, np.int64)
    assert source_audit.intersect(none, few).tolist() == [] and source_audit.intersect(few, none).tolist() == [-1] * len(few)


def plain_runs(words):
    found, n = {}, len(words)
    for q in range(1, n // 2 + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(12, 2 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((start, end - start, q) for (start, end), q in found.items())


def test_runs_of_random_words():
    chance = random.Random(5)
    for _ in range(400):
        texts = []
        for _ in range(chance.randint(1, 4)):
            n, kinds = chance.randint(0, 90), chance.choice([1, 2, 2, 3, 4, 20])
            text = [chance.randrange(kinds) for _ in range(n)]
            if n > 3:
                a, p = chance.randrange(n), chance.randint(1, n // 3)
                text = [text[i] if i < a else text[a + (i - a) % p] for i in range(n)]
                text[chance.randrange(n)] = 0
            texts.append(text)
        hashes, owner = np.array([w for t in texts for w in t], np.uint64), np.repeat(np.arange(len(texts)), list(map(len, texts)))
        start, end, period = repeat_runs.find_runs(mix(hashes + np.uint64(9)), owner)
        first = np.concatenate(([0], np.cumsum(list(map(len, texts)))))
        want = [(s + first[k], length, q) for k, t in enumerate(texts) for s, length, q in plain_runs(t)]
        assert list(zip(start.tolist(), (end - start).tolist(), period.tolist())) == want
