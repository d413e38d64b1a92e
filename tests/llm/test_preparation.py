"""Mixing, languages, fingerprints, packing, chat formatting and URL rules."""

import hashlib
import os
import random
import zlib
from urllib.parse import urljoin

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millguard.llm import fingerprints, language, mixing, packing, preferences, url_filter
from tests.llm.test_duplicates import roots

ODD = [(900, None), (901, ""), (902, " \n"), (903, "long " * 20000), (904, "123 +-"), (905, "a<|endoftext|>b")]


@pytest.fixture(scope="module")
def documents(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", "lang", "source").unionByName(
        spark.createDataFrame(ODD, "doc_id long, text string"), allowMissingColumns=True
    ).cache()


def test_languages_of_held_out_documents(documents):
    labelled = documents.where("lang is not null")
    model = language.fit(labelled.where(~language.held_out()))
    found = {r.doc_id: r for r in language.identify(documents.withColumn("score", F.lit("x")), model).collect()}
    held = labelled.where(language.held_out()).select("doc_id", "lang").collect()
    assert sum(found[r.doc_id].lang_pred == r.lang for r in held) >= 0.95 * len(held) > 0
    assert all(found[k].lang_pred == "und" and found[k].score == 0 for k in (900, 901, 902, 904))
    nothing = language.fit(documents.where("false"))
    assert language.identify(documents, nothing).select("lang_pred").distinct().collect() == [("und",)]


@pytest.mark.parametrize("languages", [2, 4, 6, 7, 30])
def test_codewords_differ(languages):
    codes = language.codewords(languages)
    assert len({tuple(c) for c in codes}) == languages and (abs(codes.sum(0)) < languages).all()


def test_mix_meets_its_targets(documents):
    mixed = mixing.mixed_documents(documents).collect()
    assert len(mixed) == documents.count() and all(0 <= r.copies <= 2 for r in mixed)
    sources = {r.source: (r.source_size, r.target) for r in mixed}
    assert sum(t for _, t in sources.values()) == pytest.approx(1.5 * sum(s for s, _ in sources.values()))
    for source, (_, target) in sources.items():
        own = sorted((r for r in mixed if r.source == source), key=lambda r: r["size"])
        taken = sum(r.copies * r["size"] for r in own)
        # Whole copies of about ten documents can't come closer than a typical one, and
        # those without a source are all but one document of 20,000 words.
        nearest = own[len(own) // 2]["size"] if source else own[-1]["size"] / 2
        assert taken == pytest.approx(target, abs=nearest)
    assert sorted(mixed) == sorted(mixing.mixed_documents(documents.repartition(5)).collect())


def test_targets_reshare_what_small_sources_cannot_give(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 1000)], "source string, source_size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert targets == {"a": 20, "b": pytest.approx((3015 - 20) * 2 / 3), None: pytest.approx((3015 - 20) / 3)}


def test_fingerprints(documents):
    rows = sorted(((r.doc_id, r.text or "") for r in documents.collect()), reverse=True)
    found = {r.doc_id: r for r in fingerprints.fingerprint(documents, 7).collect()}
    assert len(found) == len(rows)
    for (i, text), (j, after) in zip(rows, rows[1:] + rows[:1], strict=True):
        third = len(text) // 3
        edited = text[: len(text) - third] + after[:third]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        pair = [np.frombuffer(bytes.fromhex(found[k].fingerprint), ">u2") for k in (i, j)]
        assert found[i].near_next == fingerprints.likeness(*pair)
    assert found[900].fingerprint == found[901].fingerprint == ""
    long = [r for r in found.values() if r.n_chars > 500]
    assert min(r.near_edited for r in long) > max(r.near_next for r in long if r.doc_id < 900)


def test_packing_round_trip(documents):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    pieces = packing.pack(documents.union(documents.where("doc_id = 3")), folder, 256).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    assert all(p.length & (p.length - 1) == 0 and p.length <= 256 and len(p.ids) == 4 * p.length for p in pieces)
    for r in documents.where("doc_id <> 3").collect():
        own = sorted((p for p in pieces if p.doc_id == r.doc_id), key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist()
        assert ids == [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1] and own[0].doc_tokens == len(ids)
    checks = packing.packed_pieces(documents.where("doc_id = 900")).collect()
    assert [c.ids_crc32 for c in checks] == [zlib.crc32((1).to_bytes(4, "little"))]


def test_preferences_share_their_prompt(spark):
    # Made-up chat turns.
    def turns(*rows):
        return spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("part", F.lit(1))

    chosen = turns((1, 0, "user", "hi"), (1, 1, "assistant", "good"), (1, 1, "assistant", "good"), (2, 0, "user", None), (3, 100, "user", "<|im_end|>"))
    rejected = turns((1, 0, "user", "hi"), (1, 1, "assistant", "bad"), (1, 2, "user", "why"), (2, 0, "user", None), (None, 0, "user", "x"))
    found = {r.conv_id: r for r in preferences.format_preferences(chosen, rejected).collect()}
    assert found.keys() == {1, 2, 3}
    assert found[1].prompt == "<|im_start|>user\nhi<|im_end|>\n"
    assert found[1].chosen == "<|im_start|>assistant\ngood<|im_end|>\n"
    assert [m.loss for m in found[1].rejected_mask] == [True, False]
    assert sum(m.length for m in found[1].rejected_mask) == len(found[1].rejected)
    assert found[2].chosen == found[2].rejected == "" and found[2].prompt
    assert found[3].prompt == "" and found[3].part == found[3].last_part == 0 and found[3].chosen.count("<|im_end|>") == 1


def test_urls(spark):
    rules = [("allow", "org", "/"), ("block", "bad.org", "/x/"), ("block", "com", "/")]
    urls = ["http://a.BAD.org/x/1?q", "https://bad.org/y", "http://a.net/1", "http://b.net/1", "http://c.net/1#f", "http://com/", "http://notcom/z", "nothing", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").withColumn("html", F.lit(
        '<link href="http://evil.com/p" rel=canonical><meta http-equiv="refresh" content="0; url=http://q.net/">'))
    assert {r.target for r in url_filter.page_links(pages).collect()} == {"http://evil.com/p", "http://q.net/"}
    links = spark.createDataFrame(
        [("http://a.net/1", "http://m.net/"), ("http://m.net/", "http://evil.com/p"), ("http://c.net/1", "http://evil.com/q"), ("http://good.org/", "http://c.net/1"), (None, "x")],
        "source string, target string",
    )
    found = {r.page_id: r for r in url_filter.judge_urls(pages, links, rules).collect()}
    assert [found[k].verdict for k in range(9)] == ["block", "allow", "block", "allow", "allow", "block", "allow", "allow", "allow"]
    assert (found[0].host, found[0].path, found[0].rule) == ("a.bad.org", "/x/1", "bad.org/x/")
    assert found[8].host == found[7].path == "" and found[2].rule is None


def test_long_pairs_come_out_whole(spark):
    """Random made-up pairs against a plain version; with few turns to a row, joining the parts gives the same."""
    draw = random.Random(11)

    def show(turns):
        return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)

    pairs, sides = {}, ([], [])
    for conv in range(30):
        shared = [(("user", "assistant")[k % 2], f"t{draw.randrange(99)}") for k in range(draw.choice([0, 1, 5, 70, 200]))]
        ends = [[("assistant", f"{side}{k}") for k in range(draw.randrange(1, 80))] for side in "cr"]
        pairs[conv] = (show(shared), *map(show, ends))
        for rows, end in zip(sides, ends, strict=True):
            rows += [(conv, k + 1000, *turn) for k, turn in enumerate(shared + end)]
    tables = [spark.createDataFrame(rows, "conv_id long, turn int, role string, text string") for rows in sides]
    whole = preferences.format_preferences(*tables).collect()
    assert {r.conv_id: (r.prompt, r.chosen, r.rejected) for r in whole} == pairs and len(whole) == len(pairs)
    parts = {}
    for r in sorted(preferences.format_preferences(*tables, most_turns=7).collect(), key=lambda r: r.part):
        parts[r.conv_id] = tuple(a + b for a, b in zip(parts.get(r.conv_id, ("", "", "")), (r.prompt, r.chosen, r.rejected), strict=True))
    assert parts == pairs


def test_links_mean_what_a_browser_takes_them_for(spark):
    page = "http://h.org/a/b/page.html?x=1#top"
    targets = ["/p", "p", "../p?q=1", "./", "..", "?id=2", "//other.com/z", "https://e.com/x?y", "a/../../c", "../../../up", "p#part", "x/."]
    html = "".join(f'<link rel="canonical" href="{t}">' for t in targets)
    pages = spark.createDataFrame([(page, html), ("nothing", html), (None, None)], "url string, html string")
    assert [r.target for r in url_filter.page_links(pages).collect()] == [urljoin(page, t) for t in targets]


def test_verdicts_of_random_links(spark):
    draw = random.Random(12)
    rules = [("allow", "org", "/"), ("block", "x.org", "/a"), ("block", "com", "/b")]
    urls = [f"http://{draw.choice(['x.org', 'y.org', 'z.com', 'n.net', 'm.net'])}/{draw.choice('abc')}{draw.choice(['', '?id=1', '?id=2'])}" for _ in range(60)]
    links = [(draw.choice(urls), draw.choice(urls)) for _ in range(18)]
    groups = roots((a, b) for a, b in links if a != b)

    def own(url):
        host, path = url[7:].split("?")[0].split("/")
        fits = [(len(h + p), v, h + p) for v, h, p in rules if (host == h or host.endswith("." + h)) and ("/" + path).startswith(p)]
        return max(fits)[1:] if fits else (None, None)

    expected = {}
    for i, url in enumerate(urls):
        verdict, rule = own(url)
        aliases = [v for v in (own(u)[0] for u, g in groups.items() if g == groups.get(url)) if v]
        expected[i] = (rule, verdict or min(aliases, default="allow"), verdict is None and bool(aliases))
    found = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), spark.createDataFrame(links, "source string, target string"), rules)
    assert {r.page_id: (r.rule, r.verdict, r.inherited) for r in found.collect()} == expected
    assert {r[2] for r in expected.values()} == {True, False}
