"""Collocations against a brute-force version, on small made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from millguard.llm import collocations

SCHEMA = "doc_id long, text string, lang string, word string, total int"


def plain(rows, longest, least, first, covered=(50, 100)):
    """Rows (lang, rank, phrase, a, l, r, n, score) by counting every phrase."""
    by_lang = {}
    for _, text, lang, *_ in rows:
        counts = by_lang.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(1, longest + 1):
                counts.update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    result = []
    for lang, counts in by_lang.items():
        n = sum(c for p, c in counts.items() if len(p) == 1)
        found = {p: c for p, c in counts.items() if len(p) > 1 and c >= least}
        kept = []
        for p, a in found.items():
            if any(100 * f >= 50 * a and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, f in found.items() if len(q) > len(p)):
                continue
            score, _, left, right = min((1000000 * a * a // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), left, right))
        result += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(kept)[:first], 1)]
    return sorted(result)


def made_up(draw, documents, vocabulary):
    rows = [(900, None, "en", "w", 1), (901, "", None, "w", 1), (902, " .\n, ", "de", "w", 1), (903, "x " * 3000, None, "w", 1), (904, "Éa あ ß, " * 12, "de", "w", 1)]
    for i in range(documents):
        words = [f"W{min(int(draw.paretovariate(0.7)), vocabulary)}" for _ in range(draw.randrange(120))]
        rows.append((i, "".join(w + draw.choice([" ", " ", "\t", "  ", ". ", ",", "\n"]) for w in words), draw.choice(["en", "de", None, "und"]), "w", 1))
    return rows


@pytest.mark.parametrize(("ranked", "crowded", "longest"), [(1 << 16, 50, 3), (20, 50, 3), (1 << 16, 1 << 13, 4)])
def test_collocations(spark, monkeypatch, ranked, crowded, longest):
    """With few ranks, most words are beyond them; with low limits, tiles are crowded."""
    monkeypatch.setattr(collocations, "RANKED", ranked)
    monkeypatch.setattr(collocations, "CROWDED", crowded)
    rows = made_up(random.Random(ranked + longest), 200, 60)
    found = collocations.collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), longest, first=40)
    expected = plain(rows, longest, 10, 40)
    assert sorted(tuple(r) for r in found.collect()) == expected and len(expected) > 80


def test_nothing_to_count(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations.collocations(spark.createDataFrame([(1, "one two three", None, "", 0)], SCHEMA)).count() == 0


def test_tiles_count_like_a_dictionary(monkeypatch):
    monkeypatch.setattr(collocations, "CROWDED", 300)
    draw = np.random.default_rng(3)
    left, right = (np.concatenate([draw.integers(0, 300, 5000), draw.integers(0, 1 << 16, 5000)]) for _ in range(2))
    expected = Counter(zip(left.tolist(), right.tolist(), strict=True))
    found = [a.tolist() for a in collocations.tile_counts(left, right)]
    assert {(a, b): c for a, b, c in zip(*found, strict=True)} == expected
    assert not len(collocations.tile_counts(left[:0], right[:0])[2])
