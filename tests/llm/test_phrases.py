"""Phrases against plain counting, and filters that give every key back."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpora import LOWER
from worksite.llm.phrases import collocations
from worksite.llm.quotient_filter import QuotientFilter, merged, permuted, restored


@pytest.mark.parametrize("bits", [1, 2, 7, 34, 63, 64])
def test_filters_lose_nothing(bits):
    draw = np.random.default_rng(bits)
    keys = draw.integers(0, 1 << bits, 5000, np.uint64) if bits < 64 else draw.integers(0, 2 ** 64 - 1, 5000, np.uint64)
    keys = np.r_[keys, keys[:3000], np.zeros(300, np.uint64)]
    assert (restored(permuted(keys, bits), bits) == keys).all()
    want = Counter(keys.tolist())
    shards = [QuotientFilter.load(QuotientFilter.of(part, bits).dump(bits), bits) for part in np.array_split(keys, 7)]
    whole = merged(shards + [QuotientFilter.of(keys[:0], bits)])
    assert dict(zip(restored(whole.keys, bits).tolist(), whole.counts.tolist())) == want
    parts = min(3, bits - 1)
    again = [(part.keys | np.uint64(i << (bits - parts)), part.counts) for i, part in whole.slices(bits, parts)]
    assert (np.concatenate([k for k, _ in again]) == whole.keys).all()


def plain_version(rows, least, best):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, 5):
                counts[lang or "und"].update(zip(*[words[i:] for i in range(n)]))
    for lang, seen in counts.items():
        phrases = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        around = Counter()
        for p, a in phrases.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    around[p[i:i + n]] = max(around[p[i:i + n]], a)
        found = []
        for p, a in phrases.items():
            if 100 * around[p] < 80 * a:
                score, _, left, right = min((2000000 * a // (seen[p[:k]] + seen[p[k:]]), k, seen[p[:k]], seen[p[k:]])
                                            for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:best], 1):
            yield lang, rank, phrase.decode(), -a, left, right, totals[lang], -score


def made_up_rows(n: int):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(12)] + ["É", "é", "The", "the", "日本", "x" * 300]
    rows = []
    for i in range(n):
        parts = []
        for _ in range(draw.randint(0, 60)):
            parts.append(draw.choice(["in the long run", "New York", "as far as I know", draw.choice(words), draw.choice(words[:3])]))
            parts.append(draw.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "! "]))
        rows.append((draw.choice(["en", "en", "fr", None]), "".join(parts)))
    return rows + [("en", None), (None, ""), ("de", "only once"), ("de", " .,; "), *[("es", "the same line, again and again")] * 40]


@pytest.mark.parametrize("least, best", [(5, 2000), (30, 7)])
def test_collocations(spark, least, best):
    rows = made_up_rows(300)
    texts = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, words string").repartition(5)
    found = [tuple(r) for r in collocations(texts, least, best).collect()]
    assert sorted(found) == sorted(plain_version(rows, least, best)) and len(found) > 20


def test_nothing_frequent(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert collocations(spark.createDataFrame([("en", "a b c")], "lang string, text string")).count() == 0
