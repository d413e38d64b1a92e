"""SimHash groups against a brute-force version, on small made-up texts."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from millguard.llm import simhash
from tests.llm.test_duplicates import ODD, roots, table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(codes, radius):
    ids = sorted(codes)
    groups = roots((a, b) for n, a in enumerate(ids) for b in ids[:n] if (codes[a] ^ codes[b]).bit_count() <= radius)
    return {i: groups.get(i, i) for i in ids}


def test_groups_of_texts(spark):
    draw = random.Random(9)
    base = [[f"w{draw.randrange(300)}" for _ in range(draw.choice([1, 2, 3, 60, 300]))] for _ in range(12)]
    rows = list(ODD)
    for i in range(150):
        text = [w if draw.random() > 0.01 else "Édit" for w in draw.choice(base)]
        rows.append((i, " ".join(text).upper() if i % 2 else "\v\n".join(text)))
    codes = {i: plain_fingerprint(text) for i, text in rows}
    found = simhash.close_groups(table(spark, rows).withColumn("fingerprint", F.lit("other")).withColumn("component_id", F.lit("x"))).collect()
    groups = plain_groups(codes, 3)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{c:016x}", groups[i]) for i, c in codes.items()}
    assert len(set(groups.values())) < len({*codes.values()}) < len(rows)
    twice = simhash.close_groups(table(spark, [(1, "a b c d"), (1, "a b c d"), (None, "q r s"), (None, None)])).collect()
    assert sorted((r.doc_id is None, r.component_id) for r in twice if r.component_id) == [(False, 1), (False, 1)] and len(twice) == 4
    assert simhash.close_groups(table(spark, [])).count() == 0


@pytest.mark.parametrize(("radius", "part"), [(0, 4096), (1, 4096), (2, 4096), (3, 4096), (3, 7), (5, 50)])
def test_no_link_is_lost_between_tiles(spark, monkeypatch, radius, part):
    """Fingerprints around a few centres, at every distance near the radius; small parts split the tiles."""
    monkeypatch.setattr(simhash, "PART", part)
    draw = random.Random(radius)
    codes = [0, 2**64 - 1]
    for _ in range(40):
        centre = draw.getrandbits(64)
        for _ in range(12):
            codes.append(centre ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(radius + 3))))
    codes = dict(enumerate(dict.fromkeys(codes)))
    signed = [(i, int(np.array(c, np.uint64).view(np.int64))) for i, c in codes.items()]
    links = simhash.close_links(spark.createDataFrame(signed, "first long, fingerprint long"), radius).collect()
    assert all((codes[r.a] ^ codes[r.b]).bit_count() <= radius for r in links)
    found = roots((r.a, r.b) for r in links)
    assert {i: found.get(i, i) for i in codes} == plain_groups(codes, radius)
