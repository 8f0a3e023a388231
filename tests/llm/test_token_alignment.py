"""Aligned tokens against the tokenizers' own results and every overlap listed."""

import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tests.llm.corpora import odd_texts
from worksite.llm.token_alignment import aligned_tokens


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return [os.path.join(folder, name) for name in
            ("byte_bpe_50k.json", "byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]


def byte_letters() -> dict[str, int]:
    """What byte each letter of a byte-level vocabulary stands for."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in own)}


def plain_version(rows, json_path, model_path):
    one = Tokenizer.from_file(json_path)
    one.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_file=model_path)
    letters, aligned, count = byte_letters(), {}, Counter()

    def spans(parts):
        ends = [0]
        for part in parts:
            ends.append(ends[-1] + len(part))
        return list(zip(ends[:-1], ends[1:]))
    for i, text in rows:
        aligned[i] = [], [], [], []
        if not text:
            continue
        a, b = one.encode(" " + text, add_special_tokens=False).ids, other.encode(text)
        parts_a = [bytes(letters[c] for c in one.id_to_token(t)) for t in a]
        parts_b = [bytes([int(p[3:5], 16)]) if other.is_byte(t) else p.replace("▁", " ").encode()
                   for t, p in zip(b, other.id_to_piece(b))]
        if not b"".join(parts_a) == b"".join(parts_b) == (" " + text).encode():
            continue
        spans_a, spans_b, links, first = spans(parts_a), spans(parts_b), [], 0
        for x, (lo, hi) in enumerate(spans_a):
            while spans_b[first][1] <= lo:
                first += 1
            y = first
            while y < len(b) and spans_b[y][0] < hi:
                links.append((a[x], b[y]))
                y += 1
        shared = sorted({hi for _, hi in spans_a} & {hi for _, hi in spans_b})
        groups = [([a[x] for x, (p, q) in enumerate(spans_a) if lo <= p and q <= hi],
                   [b[y] for y, (p, q) in enumerate(spans_b) if lo <= p and q <= hi])
                  for lo, hi in zip([0, *shared], shared)] if len(a) < 3000 else None
        aligned[i] = a, b, groups, links
        count.update(links)
    best = Counter()
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    return {i: (len(a), len(b), None if groups is None else ";".join(
                ",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups),
                len(links), sum(count[p] == best[p[1]] for p in links), sum(count[p] for p in links))
            for i, (a, b, groups, links) in aligned.items()}


def test_alignment(spark, paths):
    # made-up texts with strings of special tokens, pieces' own sign for a space, and rare characters
    more = ["<|endoftext|> <s> </s> <unk>", "a▁b", " two  spaces   and more ", "\n\ttabs\r\n", "日本語のテキスト 🙂🙂", "\u0000zero",
            "é ﬁ ½", "word" * 700]
    rows = odd_texts() + [(1000 + i, t) for i, t in enumerate(more)]
    want = plain_version(rows, paths[0], paths[2])
    texts = spark.createDataFrame([(i, t, "x") for i, t in rows], "id long, text string, chunk string").repartition(3)
    found = aligned_tokens(texts, *paths[1:]).collect()
    assert len(found) == len(rows) and want[1001][0] == 0  # a side that reads another text than it was given
    for r in found:
        n_a, n_b, groups, n_links, n_best, count_sum = want[r.id]
        assert (r.n_a, r.n_b, r.n_links, r.n_best, r.count_sum) == (n_a, n_b, n_links, n_best, count_sum)
        assert r.n_groups == (r.groups.count(";") + 1 if n_a else 0) == n_a + n_b - n_links
        assert groups is None or r.groups == groups


def test_no_texts(spark, paths):
    assert aligned_tokens(spark.createDataFrame([], "id string, text string"), *paths[1:]).count() == 0
    blank = spark.createDataFrame([("a", None), ("a", "")], "id string, text string")
    assert [(r.id, r.n_a, r.groups) for r in aligned_tokens(blank, *paths[1:]).collect()] == [("a", 0, "")] * 2
