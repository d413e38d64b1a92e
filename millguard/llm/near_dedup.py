"""Near duplicates by MinHash, with sequential Bayesian verification.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of 0.75 or more. Signatures are banded; documents that share a band
are candidates. A candidate pair's signatures are compared batch by batch, and
the pair is given up as soon as the posterior probability that it is similar
enough falls below a chosen miss probability. The first batch is one bit of
every hash, which travels with the bands, so most pairs end before they are
made. What survives is confirmed on the full shingle sets.

Equal sets are merged beforehand, and each band's group first compares with a few
heads, which links most of what is similar. Then all members of a band that are
still in different components meet, in cells of bounded size; pairs are compared
inside a cell and only links leave it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millguard.llm.components import components
from millguard.llm.storage import keep, keep_bucketed, read
from millguard.llm.text import LOWER, U64, blocks, mix, utf8, words

SHINGLE = 5
SIMILAR = (75, 100)
HASHES, ROWS, BATCH = 128, 4, 32
MISS = 1e-6
#: Heads that a band's documents meet in one turn.
HEADS = 8
#: Documents that are confirmed against one copy of their head's text.
CELL = 256
#: Members of a band that share one part; a cell holds two parts.
PART = 1024
_factors = np.random.default_rng(5).integers(1, 2**62, (HASHES + SHINGLE, 1), dtype=U64) * U64(2) + U64(1)


def shingles(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Each row's distinct shingles as sorted hashes. Fewer than five words make one shingle."""
    codes, bounds = words(LOWER[data], offsets)
    joined = sum(codes[k : len(codes) - SHINGLE + 1 + k] * _factors[HASHES + k] for k in range(SHINGLE)) if len(codes) >= SHINGLE else codes[:0]
    joined = mix(joined)
    out = []
    for a, b in zip(bounds, bounds[1:], strict=False):
        if b - a >= SHINGLE:
            own = np.sort(joined[a : b - SHINGLE + 1])
            out.append(own[np.append(True, own[1:] != own[:-1])])
        elif b > a:
            out.append(mix(np.sum(codes[a:b] * _factors[HASHES : HASHES + b - a, 0], keepdims=True) + U64(b - a)))
        else:
            out.append(codes[:0])
    return out


def sketches(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, two hashes of the whole set, 128 minimum hashes of 16 bits, and the lowest bit of each."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for i, j in blocks(offsets):
                sets = shingles(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
                sizes = np.array([len(s) for s in sets])
                least, sums = np.zeros((HASHES, len(sets)), U64), np.zeros((2, len(sets)), U64)
                if sizes.any():
                    every, full = np.concatenate(sets), np.flatnonzero(sizes)
                    heads = (np.cumsum(sizes) - sizes)[full]
                    for k in range(HASHES):
                        least[k, full] = np.minimum.reduceat(every * _factors[k], heads)
                    sums[0, full], sums[1, full] = np.add.reduceat(every, heads), np.add.reduceat(mix(every), heads)
                signature = (mix(least) >> U64(48)).astype("<u2").T
                bits = np.ascontiguousarray(np.packbits((signature & 1).astype(np.uint8), axis=1)).view(np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[i:j], pa.array(sizes), *(pa.array(s.view(np.int64)) for s in sums),
                     pa.array([s.tobytes() for s in signature], pa.binary()), *(pa.array(b) for b in bits)],
                    ["doc_id", "n_shingles", "set_a", "set_b", "signature", "bits_a", "bits_b"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_a long, set_b long, signature binary, bits_a long, bits_b long"
    )


def least_matches(compared: int, threshold: float, miss: float) -> int:
    """The fewest matches among ``compared`` hashes at which a similarity of at least
    ``threshold`` still has posterior probability ``miss``, from a uniform prior."""
    likely = 0.0
    for matches in range(compared + 1):
        likely += math.comb(compared + 1, matches) * threshold**matches * (1 - threshold) ** (compared + 1 - matches)
        if likely >= miss:
            return matches
    return compared


def batch_bounds(threshold: float, miss: float) -> list[tuple[int, int]]:
    """The fewest matches after each batch of hashes."""
    return [(n, least_matches(n, threshold, miss)) for n in range(BATCH, HASHES + 1, BATCH)]


def plausible(pairs: DataFrame, signatures: DataFrame, threshold: float, miss: float) -> DataFrame:
    """The ``pairs`` (doc, head) that no batch of hashes rules out, with their matches."""
    bounds = batch_bounds(threshold, miss)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(-1, HASHES) for c in (2, 3))
            alive, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
            for n, least in bounds:
                matches[alive] += (left[alive, n - BATCH : n] == right[alive, n - BATCH : n]).sum(1)
                alive = alive[matches[alive] >= least]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(alive)), batch.column(1).take(pa.array(alive)), pa.array(matches[alive])], ["doc", "head", "matches"])

    def of(name: str) -> DataFrame:
        return signatures.select(F.col("doc_id").alias(name), F.col("signature").alias(f"{name}_signature"))

    return pairs.join(of("doc"), "doc").join(of("head"), "head").select("doc", "head", "doc_signature", "head_signature").mapInArrow(
        compare, "doc long, head long, matches long"
    )


def confirmed(pairs: DataFrame, texts: DataFrame, similar: tuple[int, int]) -> DataFrame:
    """The ``pairs`` (doc, head) whose full shingle sets are similar enough, as edges a, b.

    The documents of one head are dealt out in cells; each gets one copy of the head's text."""
    cells = pairs.groupBy("head").agg(F.ceil(F.count("*") / CELL).alias("cells"))
    dealt = pairs.join(cells, "head").select("doc", "head", F.pmod(F.xxhash64("doc"), "cells").alias("cell"))
    visits = dealt.select(F.col("doc").alias("doc_id"), "head", "cell", F.lit(1).alias("role")).union(
        cells.select(F.col("head").alias("doc_id"), "head", F.explode(F.sequence(F.lit(0).cast("long"), F.col("cells") - 1)).alias("cell"), F.lit(0).alias("role"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = np.zeros(0, U64)
        for batch in batches:
            data, offsets = utf8(batch.column(3))
            ids, heads, roles = (batch.column(k).to_pylist() for k in range(3))
            edges = []
            for i, j in blocks(offsets):
                for k, own in enumerate(shingles(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]), i):
                    if roles[k] == 0:
                        head = own
                        continue
                    at = np.searchsorted(head, own)
                    shared = int((head[np.minimum(at, len(head) - 1)] == own).sum())
                    if shared * similar[1] >= (len(head) + len(own) - shared) * similar[0]:
                        edges.append((ids[k], heads[k]))
            yield pa.RecordBatch.from_arrays([pa.array([e[n] for e in edges], pa.int64()) for n in (0, 1)], ["a", "b"])

    return (
        texts.join(visits, "doc_id").select("doc_id", "head", "role", "text", "cell")
        .repartition("head", "cell").sortWithinPartitions("head", "cell", "role").mapInArrow(compare, "a long, b long")
    )


def cells(members: DataFrame) -> DataFrame:
    """Deal out the ``members`` (doc, band, component) of bands with several components, so
    that any two of different components meet in one cell.

    The members of a band's largest component needn't meet each other: they have parts
    of their own, which only meet those of the others."""
    per_component = members.groupBy("band", "component").agg(F.count("*").alias("n"))
    sizes = per_component.groupBy("band").agg(F.max(F.struct("n", "component")).alias("most"), F.sum("n").alias("n"), F.count("*").alias("several"))
    large = F.col("n") > PART
    sizes = sizes.where("several > 1").select(
        "band", F.when(large, F.col("most.component")).alias("crowd"),
        F.when(large, F.ceil((F.col("n") - F.col("most.n")) / PART)).otherwise(1).alias("parts"),
        F.when(large, F.ceil(F.col("most.n") / PART)).otherwise(0).alias("crowd_parts"),
    )
    crowded = F.coalesce(F.col("component") == F.col("crowd"), F.lit(False))
    own = F.when(crowded, F.col("parts") + F.pmod(F.xxhash64("doc"), F.greatest("crowd_parts", F.lit(1)))).otherwise(F.pmod(F.xxhash64("doc"), "parts"))
    others = F.sequence(F.lit(0).cast("long"), F.when(crowded, F.col("parts")).otherwise(F.col("parts") + F.col("crowd_parts")) - 1)
    return members.join(sizes, "band").select("doc", "band", "component", own.alias("part"), F.explode(others).alias("other")).select(
        F.xxhash64("band", F.least("part", "other"), F.greatest("part", "other")).alias("cell"), "doc", "component",
        F.col("band").bitwiseAND(HASHES // ROWS - 1).alias("band"), "part", "other",
    )


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that are sorted by their first column, in batches that don't part equal values."""
    rest = []
    for batch in batches:
        if not len(batch):
            continue
        values = batch.column(0).to_numpy()
        last = int(np.searchsorted(values, values[-1]))
        if rest and (last or rest[-1].column(0)[0].as_py() != values[0]):
            yield pa.concat_batches([*rest, batch.slice(0, last)])
            rest = []
        elif last:
            yield batch.slice(0, last)
        rest.append(batch.slice(last))
    if rest:
        yield pa.concat_batches(rest)


def cell_pairs(batch: pa.RecordBatch, bounds: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of one cell (see ``cells``, with the signature behind) that no batch of hashes
    rules out and whose components differ. A pair counts in the first band that it shares."""
    cell, _, component, band, part, other = (batch.column(k).to_numpy() for k in range(6))
    signatures = np.frombuffer(b"".join(batch.column(6).to_pylist()), "<u2").reshape(-1, HASHES)
    bands = signatures.view(np.uint64)
    left, right, rows, step = [], [], np.arange(len(cell)), 0
    while len(rows):
        step += 1
        rows = rows[rows + step < len(cell)]
        rows = rows[cell[rows] == cell[rows + step]]
        # Members of one part meet where the part meets itself.
        a = rows[(component[rows] != component[rows + step]) & ((part[rows] != part[rows + step]) | (part[rows] == other[rows]))]
        matches = np.zeros(len(a), np.int64)
        for n, least in bounds:
            matches += (signatures[a, n - BATCH : n] == signatures[a + step, n - BATCH : n]).sum(1)
            a, matches = a[matches >= least], matches[matches >= least]
        a = a[(bands[a] == bands[a + step]).argmax(1) == band[a]]
        left.append(a)
        right.append(a + step)
    return np.concatenate(left), np.concatenate(right)


def cell_links(sets: list[np.ndarray], component: np.ndarray, left: np.ndarray, right: np.ndarray, similar: tuple[int, int]) -> list[tuple[int, int]]:
    """Pairs of ``left`` and ``right`` with similar ``sets``, as many as it takes to join their components."""
    component, edges = component.copy(), []
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    codes = np.split(codes, np.cumsum(sizes)[:-1])
    own = np.zeros(sizes.sum(), bool)
    order = np.argsort(left, kind="stable")
    left, right = left[order], right[order]
    starts = np.flatnonzero(np.append(True, left[1:] != left[:-1])) if len(left) else left
    for i, partners in zip(left[starts], np.split(right, starts[1:]), strict=False):
        partners = partners[component[partners] != component[i]]
        if not len(partners):
            continue
        own[codes[i]] = True
        shared = np.add.reduceat(own[np.concatenate([codes[j] for j in partners])], np.cumsum(sizes[partners]) - sizes[partners], dtype=np.int64)
        own[codes[i]] = False
        found = partners[shared * similar[1] >= (sizes[i] + sizes[partners] - shared) * similar[0]]
        joined, first = np.unique(component[found], return_index=True)
        edges += [(i, j) for j in found[first]]
        component[np.isin(component, joined)] = component[i]
    return edges


def remaining_links(members: DataFrame, signatures: DataFrame, texts: DataFrame, similar: tuple[int, int], miss: float) -> DataFrame:
    """Edges a, b that join all components of ``members`` (doc, band, component) with similar
    documents in one band. Texts only go to cells in which signatures leave a pair open."""
    bounds = batch_bounds(similar[0] / similar[1], miss)

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_cells(batches):
            yield batch.take(pa.array(np.unique(np.concatenate(cell_pairs(batch, bounds)))))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_cells(batches):
            data, offsets = utf8(batch.column(7))
            sets = [s for i, j in blocks(offsets) for s in shingles(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])]
            edges = cell_links(sets, batch.column(2).to_numpy(), *cell_pairs(batch, bounds), similar)
            ids = batch.column(1).to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array([ids[e[n]] for e in edges], pa.int64()) for n in (0, 1)], ["a", "b"])

    dealt = cells(members).join(signatures.select(F.col("doc_id").alias("doc"), "signature"), "doc")
    dealt = dealt.select("cell", "doc", "component", "band", "part", "other", "signature").repartition("cell").sortWithinPartitions("cell")
    left = keep(dealt.mapInArrow(opened, dealt.schema), "open_cells")
    return (
        left.join(texts.select(F.col("doc_id").alias("doc"), "text"), "doc").select(*left.columns, "text")
        .repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long")
    )


def merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (doc, component) after joining the components at both ends of ``links`` (a, b)."""
    ends = links
    for end in ("a", "b"):
        ends = ends.join(groups.select(F.col("doc").alias(end), F.col("component").alias(f"{end}_group")), end)
    now = components(ends.select(F.col("a_group").alias("a"), F.col("b_group").alias("b"))).withColumnRenamed("component", "now")
    return keep(groups.join(now, F.col("component") == F.col("node"), "left").select("doc", F.coalesce("now", "component").alias("component")), "groups")


def near_duplicate_groups(documents: DataFrame, similar: tuple[int, int] = SIMILAR, miss: float = MISS) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``documents`` (doc_id, text).

    A component's id is its smallest doc_id, which is the document that stays. Null
    texts and texts without words have no shingles and are linked with nothing.

    Every document whose bands it shares with other components first meets the likeliest
    head of those bands; then each pair of components meets in its likeliest documents. After these two turns,
    all members of a band whose components still differ are compared."""
    threshold = similar[0] / similar[1]
    # Bits of different hashes agree half of the time.
    most_bits = HASHES - least_matches(HASHES, (1 + threshold) / 2, miss)
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    sketched = keep(sketches(documents), "sketches")
    same = ["n_shingles", "set_a", "set_b"]
    sets = keep(sketched.where("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("first")), "shingle_sets")
    firsts = sketched.join(sets.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").select("doc_id", "signature", "bits_a", "bits_b")
    firsts = keep_bucketed(firsts, "signatures", "doc_id")
    # The lowest five bits of a band's key are its number.
    band = F.explode(F.transform(F.sequence(F.lit(0), F.lit(HASHES // ROWS - 1)), lambda b: F.shiftleft(F.xxhash64(F.substring("signature", b * (2 * ROWS) + 1, F.lit(2 * ROWS))), 5).bitwiseOR(b)))
    bands = firsts.select(F.col("doc_id").alias("doc"), band.alias("band"), "bits_a", "bits_b")
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    shared = keep(bands.join(shared, "band"), "shared_bands")
    suspects = documents.join(shared.select(F.col("doc").alias("doc_id")).distinct(), "doc_id", "left_semi")
    suspects = keep_bucketed(suspects, "suspects", "doc_id")
    groups = shared.select("doc").distinct().withColumn("component", F.col("doc"))
    for turn in range(2):
        # In the first turn, a group's bands mostly have the same heads.
        order = F.xxhash64("doc", F.lit(turn), *(["band"] if turn else []))
        head = F.struct(order.alias("order"), F.col("doc").alias("head"), F.col("component").alias("of"), "bits_a", "bits_b")
        labelled = shared.join(groups, "doc")
        heads = labelled.groupBy("band").agg(
            F.array_compact(F.array(*(F.min(F.when(F.pmod(order, F.lit(HEADS)) == k, head)) for k in range(HEADS)))).alias("heads"),
            F.min("component").alias("low"), F.max("component").alias("high"),
        ).where("low < high").select("band", "heads")

        def differing(head: Column) -> Column:
            return F.bit_count(head["bits_a"].bitwiseXOR(F.col("bits_a"))) + F.bit_count(head["bits_b"].bitwiseXOR(F.col("bits_b")))

        likely = F.filter("heads", lambda h: (h["of"] != F.col("component")) & (differing(h) <= most_bits))
        met = labelled.join(heads, "band").select("doc", "component", "bits_a", "bits_b", F.explode(likely).alias("h"))
        pairs = met.select("doc", "component", "h.head", "h.of", differing(F.col("h")).alias("differing"))
        # One link settles most documents, then one for each pair of components.
        pairs = pairs.groupBy(*([F.least("component", "of"), F.greatest("component", "of")] if turn else ["doc"])).agg(F.min(F.struct("differing", "doc", "head")).alias("best")).select("best.*")
        found = plausible(pairs.select("doc", "head").distinct(), firsts, threshold, miss)
        groups = merged(groups, keep(confirmed(found.select("doc", "head"), suspects, similar), "links"))
    members = shared.select("doc", "band").join(groups, "doc")
    groups = merged(groups, keep(remaining_links(members, firsts, suspects, similar, miss), "links"))
    labels = sets.join(groups, F.col("first") == F.col("doc"), "left").select(*same, F.coalesce("component", "first").alias("component"))
    return sketched.select("doc_id", *same).join(labels, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        (F.coalesce("component", "doc_id") == F.col("doc_id")).alias("kept"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near duplicates in the documents table."""
    return near_duplicate_groups(read(spark, data_dir, "documents"))
