"""Duplicate removal against brute-force versions on small, made-up texts."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from millguard.llm import exact_dedup, line_dedup, near_dedup, repeats
from millguard.llm.components import components
from millguard.session import work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Null, empty, blank, very long and repeated texts.
ODD = [(900, None), (901, ""), (902, " \n\n"), (903, "x " * 5000), (904, "x " * 5000 + "y"), (905, "x " * 5000), (906, "éあ ß")]


def table(spark, rows):
    """With columns beyond doc_id and text, under names that the operators use too."""
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({"line": F.lit("l"), "keep_id": F.lit(1), "group": F.lit(None).cast("int")})


def roots(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {x: root(x) for x in parent}


def test_components(spark):
    draw = random.Random(2)
    edges = [(i, i + 1) for i in range(60)] + [(500, k) for k in range(600, 640)]
    edges += [(100 + draw.randrange(60), 100 + draw.randrange(60)) for _ in range(40)]
    found = components(spark.createDataFrame([*edges, (7, 7), (None, 3)], "a long, b long")).collect()
    assert {r.node: r.component for r in found} == roots(e for e in edges if e[0] != e[1])
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_exact_duplicates_over_two_batches(spark):
    index = exact_dedup.DigestIndex(spark, work_dir(spark, "test_index"), 4)
    first = {r.doc_id: r for r in index.add(table(spark, [(1, "a b"), (2, "a  b"), (3, "ab"), *ODD])).collect()}
    assert [first[k].keep_id for k in (1, 2, 3)] == [2, 2, 2] and first[2].kept and first[1].group_size == 3
    assert first[900].keep_id == first[901].keep_id == first[902].keep_id == 902  # the longest of the blank ones
    assert first[1].text_sha256 == hashlib.sha256(b"ab").hexdigest()
    later = {r.doc_id: r for r in index.add(table(spark, [(10, "a\tb and much longer"), (11, "a    b")])).collect()}
    assert later[10].kept and not later[11].kept and later[11].keep_id == 2
    assert index.add(table(spark, [])).count() == 0


def within_one(a, b):
    if len(a) > len(b):
        a, b = b, a
    return len(a) == len(b) and sum(x != y for x, y in zip(a, b, strict=True)) <= 1 or any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_repeated_lines(spark):
    draw = random.Random(1)
    words = "aa bb cc dd ee ff gg hh".split()
    base = [[draw.choice(words) for _ in range(draw.choice([2, 4, 7, 8, 9, 12, 20]))] for _ in range(20)]

    def edited(line):
        line, at, kind = list(line), draw.randrange(len(line)), draw.randrange(4)
        if kind == 0:
            line[at] = f"z{draw.randrange(5)}"
        elif kind == 1:
            del line[at]
        elif kind == 2:
            line.insert(at, draw.choice(words))
        return " ".join(line)

    rows = [(i, "\n".join(edited(draw.choice(base)) for _ in range(draw.randrange(8)))) for i in range(60)] + ODD
    lines = [((i, k), WORD.findall(line)) for i, text in rows for k, line in enumerate((text or "").split("\n"))]
    expected = {
        at for n, (at, a) in enumerate(lines) if len(a) >= 4
        and any(a == b or min(len(a), len(b)) >= 8 and abs(len(a) - len(b)) < 2 and within_one(a, b) for _, b in lines[:n])
    }
    documents = table(spark, rows)
    found = line_dedup.repeated_lines(documents)
    assert {(r.doc_id, k) for r in found.collect() for k in r.lines} == expected
    cleaned = {r.doc_id: r for r in line_dedup.remove_lines(documents, found).collect()}
    assert len(cleaned) == len(rows) and cleaned[900].text is None and cleaned[3].line == "l"
    for i, text in rows[:60]:
        assert cleaned[i].text == "\n".join(x for k, x in enumerate(text.split("\n")) if (i, k) not in expected)


def test_repeated_lines_with_all_thresholds_off(spark):
    draw = random.Random(7)
    rows = [(i, "\n".join(" ".join(draw.choice("abcdefghij") for _ in range(draw.choice([0, 2, 3, 5, 6]))) for _ in range(4))) for i in range(40)]
    rows += [(100, "k"), (101, "l\nm n"), (102, None)]
    lines = [((i, k), line.split()) for i, text in rows for k, line in enumerate((text or "").split("\n"))]
    lines = [x for x in lines if x[1]]
    expected = {at for n, (at, a) in enumerate(lines) if any(within_one(a, b) and abs(len(a) - len(b)) < 2 for _, b in lines[:n])}
    found = line_dedup.repeated_lines(table(spark, rows), line_dedup.Rules(least_words=1, words_for_edit=1))
    assert {(r.doc_id, k) for r in found.collect() for k in r.lines} == expected and len(expected) < len(lines) - 5


def test_repeated_lines_that_are_short_or_have_no_spaces(spark):
    # Made-up lines; each is followed by whether its repeats go.
    twice = {
        "All rights reserved.": True, "Yes.": False, "Page two.": False, "请在启动机器之前检查冷却液": True, "ตรวจสอบเครื่องก่อนใช้งาน": True,
    }
    rows = [(i, "\n".join(twice)) for i in range(2)] + [(i, "Read more here\nNo.") for i in range(10, 35)]
    rows += [(40, "请在启动机器之后检查冷却液"), (41, "यह मशीन हर दिन सुबह आठ बजे चलती है"), (42, "यह मशीन हर दिन सुबह नौ बजे चलती है"), (43, "Next page\n" * 30)]
    found = {r.doc_id: sorted(r.lines) for r in line_dedup.repeated_lines(table(spark, rows)).collect()}
    assert found == {1: [k for k, goes in enumerate(twice.values()) if goes], **{i: [0] for i in range(11, 35)}, 40: [0], 42: [0]}


def test_near_duplicates(spark):
    draw = random.Random(4)
    base = [[f"w{draw.randrange(400)}" for _ in range(draw.choice([3, 30, 90]))] for _ in range(12)]
    rows = list(ODD)
    for i in range(150):
        text = [w if draw.random() > 0.02 else "edit" for w in draw.choice(base)]
        rows.append((i, " ".join(text).upper() if i % 2 else "\n".join(text)))
    sets = {}
    for i, text in rows:
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    groups = roots(links)
    found = near_dedup.near_duplicate_groups(table(spark, rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(s), groups.get(i, i), groups.get(i, i) == i) for i, s in sets.items()
    }
    assert near_dedup.near_duplicate_groups(table(spark, [])).count() == 0


def test_pairs_in_a_large_family_of_almost_similar_texts(spark):
    draw = random.Random(6)
    template, rows = [f"t{k}" for k in range(171)], []

    def own(words):
        return [f"u{draw.randrange(10**9)}" for _ in range(words)]

    for i in range(2000):  # similarity 0.72 to each other
        rows.append((i, template + own(33)))
    for i in range(0, 2000, 50):  # and 0.76 to one of them
        rows.append((9000 + i, rows[i][1][:-27] + own(27)))
    found = near_dedup.near_duplicate_groups(table(spark, [(i, " ".join(text)) for i, text in rows])).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - 9000 if i >= 9000 else i for i, _ in rows}


def test_unlikely_pairs_are_given_up_and_likely_ones_never():
    bounds = [near_dedup.least_matches(n, 0.75, 1e-6) for n in (32, 64, 96, 128)]
    assert bounds == sorted(bounds) and bounds[-1] < 0.65 * 128 and bounds[0] > 0


def check_passages(spark, rows, length, first_stays):
    places = defaultdict(list)
    texts = {i: (text or "").encode() for i, text in rows}
    for i in sorted(texts):
        for s in range(len(texts[i]) - length + 1):
            places[texts[i][s : s + length]].append((i, s))
    gone = {i: bytearray(len(t)) for i, t in texts.items()}
    for found in places.values():
        for i, s in found[first_stays:] if len(found) > 1 else []:
            gone[i][s : s + length] = b"\1" * length
    documents = table(spark, rows)
    cleaned = repeats.remove_spans(documents, repeats.repeated_spans(documents, length, first_stays), length).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_removed) for r in cleaned} == {
        i: (bytes(b for b, g in zip(t, gone[i], strict=True) if not g), sum(gone[i])) for i, t in texts.items()
    }


@pytest.mark.parametrize("first_stays", [True, False])
def test_repeated_passages(spark, first_stays):
    draw, length = random.Random(3), 40
    base = ["".join(draw.choice("abé ") for _ in range(400)) for _ in range(4)]
    rows = [*ODD[:3], (907, "a" * 300), (908, "ab" * 120), (909, "xyz" * 100 + "q" * 250)]
    for i in range(50):
        at = draw.randrange(300)
        rows.append((i, "".join(draw.choice("xyz") for _ in range(draw.randrange(80))) + draw.choice(base)[at : at + draw.randrange(300)] + draw.choice(base)[: draw.randrange(250)]))
    check_passages(spark, rows, length, first_stays)


@pytest.mark.parametrize("first_stays", [True, False])
def test_a_passage_in_very_many_documents_is_sorted_in_parts(spark, monkeypatch, first_stays):
    limit, matches = 1 << 12, repeats.matches

    def bounded(texts, windows, length):
        assert sum(map(len, texts)) <= 2 * limit + 200
        return matches(texts, windows, length)

    monkeypatch.setattr(repeats, "SORTED", limit)
    monkeypatch.setattr(repeats, "matches", bounded)
    draw = random.Random(8)
    passage = "".join(draw.choice("abcdefgh") for _ in range(150))
    rows = [(i, "".join(draw.choice("xyz") for _ in range(60)) + passage + "".join(draw.choice("xyz") for _ in range(60))) for i in range(400)]
    check_passages(spark, rows, 40, first_stays)
