"""Near-duplicate documents by an exact Jaccard join of word shingles.

Two documents link when they share at least 80 % of their distinct five-word
shingles.  Shingles are ordered from rare to frequent over all documents; two
linked documents must then share a shingle of their prefixes, the first fifth.
Only shingles of several texts can be shared, so everything after the first
shuffle works on those alone.  Documents with equal prefixes and size form one
group; pairs of groups that share a prefix shingle pass length and position
filters, and only then are members compared.

Copies with equal shingle sets are one text from the start.  Within a large
group of near copies not all pairs are compared: each is compared with the
first of the group, and once linked they count as one component; only pairs
between different components are compared further, and only where their
distances from the components' centres leave room for a link, so no link
between components is lost.

Sets and shingles are named by 64-bit hashes; two of n texts are confused with
a chance of about n * n / 2**65.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm.packed import by_part, pack, shuffle_parts, split, unpack
from jobmart.llm.tables import describe, read_table, tidy
from jobmart.llm.words import SPACED, Block, blocks, hash_spans, mix, windows
from jobmart.operators.components import connected_components

WIDTH = 5
#: A shingle in so many documents of one block is frequent everywhere; where
#: it occurs is then kept with the documents, not gathered under the shingle.
FREQUENT = 32
MOST = np.iinfo(np.int32).max

PACKED = "part int, kept boolean, texts binary, sizes binary, counts binary, shingles binary, spread binary"
SHARED = "text bigint, size int, shared array<bigint>, prefix array<bigint>"


def shingle_sets(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of the block's documents, the document of each, and
    per document the set's size and a hash of the set."""
    starts, ends, bounds = block.spans(SPACED)
    shingle, doc = windows(hash_spans(block.data, starts, ends), bounds, WIDTH)
    order = np.argsort((doc.astype(np.uint64) << np.uint64(48)) | (shingle >> np.uint64(16)))
    shingle, doc = shingle[order], doc[order]
    new = np.ones(len(doc), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (doc[1:] != doc[:-1])
    shingle, doc = shingle[new], doc[new]
    size = np.bincount(doc, minlength=block.n)
    sums = np.append(np.uint64(0), np.cumsum(mix(shingle ^ np.uint64(0x51ED270B7A2F4C11))))
    at = np.append(0, np.cumsum(size))
    text = mix((sums[at[1:]] - sums[at[:-1]]) ^ size.astype(np.uint64)) | np.uint64(1)
    return shingle, doc, size, text


def text_sets(docs: DataFrame) -> DataFrame:
    """Per document the size of its shingle set and the hash of the set, null
    without words."""

    def columns(column: pa.Array) -> list:
        found = [shingle_sets(b)[2:] for b in blocks(column)]
        size = np.concatenate([s for s, _ in found])
        text = np.concatenate([t for _, t in found]).view(np.int64)
        return [size, pa.array(text, mask=size == 0)]

    return describe(docs, "n_shingles bigint, text bigint", columns)


def _scatter(parts: int):
    """Sends every shingle with its texts to the part of the shingle; places
    of a frequent one go to the parts of the texts, and only a notice goes to
    its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                shingle, doc, size, text = shingle_sets(block)
                if not len(shingle):
                    continue
                slot = (shingle >> np.uint64(42)).astype(np.int64)
                full = np.flatnonzero(np.bincount(slot, minlength=1 << 22)[slot] >= FREQUENT)
                value, at, count = np.unique(shingle[full], return_inverse=True, return_counts=True)
                often = np.zeros(len(shingle), bool)
                often[full] = (count >= FREQUENT)[at]
                rest = ~often
                yield packed_rows(shingle[rest], text[doc[rest]], size[doc[rest]], None, shingle[rest], parts, False)
                if often.any():
                    notice = value[count >= FREQUENT]
                    zero = np.zeros(len(notice), np.uint64)
                    yield packed_rows(notice, zero, zero, None, notice, parts, False)
                    yield packed_rows(shingle[often], text[doc[often]], size[doc[often]],
                                      np.full(often.sum(), MOST, np.int32), text[doc[often]], parts, True)
    return run


def packed_rows(shingle, text, size, spread, key, parts: int, kept: bool) -> pa.RecordBatch:
    """One row per part of key, with each text named once per run."""
    order, found, bounds = split(key, parts)
    shingle, text, size = shingle[order], text[order], size[order].astype(np.int32)
    new = np.ones(len(text), bool)
    new[1:] = text[1:] != text[:-1]
    new[bounds[:-1]] = True
    first = np.flatnonzero(new)
    runs = np.searchsorted(first, bounds)
    count = np.diff(np.append(first, len(text))).astype(np.int32)
    spread = np.zeros(0, np.int32) if spread is None else spread[order]
    return pa.RecordBatch.from_arrays(
        [pa.array(found), pa.array(np.full(len(found), kept)), pack(text[first], runs),
         pack(size[first], runs), pack(count, runs), pack(shingle, bounds),
         pack(spread, bounds if len(spread) else bounds * 0)],
        ["part", "kept", "texts", "sizes", "counts", "shingles", "spread"])


def _flat(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
    get = lambda name, kind: np.concatenate([unpack(b.column(name), kind) for b in batches])
    counts = get("counts", np.int32)
    return (get("shingles", np.uint64), np.repeat(get("texts", np.uint64), counts),
            np.repeat(get("sizes", np.int32), counts), get("spread", np.int32))


def _spread(parts: int):
    """Counts the texts of each shingle and sends those of several texts on
    to the parts of the texts."""

    def gathered(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        kept = table.column("kept")
        for b in table.filter(kept).to_batches():
            yield b
        own = table.filter(pc.invert(kept)).to_batches()
        if not own:
            return
        shingle, text, size, _ = _flat(own)
        order = np.argsort(shingle)
        shingle, text, size = shingle[order], text[order], size[order]
        # Only shingles seen twice need a closer look.
        twice = np.zeros(len(shingle), bool)
        twice[1:] = shingle[1:] == shingle[:-1]
        twice[:-1] |= twice[1:]
        shingle, text, size = shingle[twice], text[twice], size[twice]
        order = np.lexsort((text, shingle))
        shingle, text, size = shingle[order], text[order], size[order]
        new = np.ones(len(shingle), bool)
        new[1:] = shingle[1:] != shingle[:-1]
        first = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        other = np.ones(len(shingle), bool)
        other[1:] = new[1:] | (text[1:] != text[:-1])
        frequent = text[first] == 0 if len(first) else np.zeros(0, bool)
        count = np.bincount(group, weights=other, minlength=len(first)).astype(np.int32)
        spread = np.where(frequent, MOST, count)[group]
        use = other & (spread > 1) & (text != 0)
        if use.any():
            # By text, so that a run names each text once.
            shingle, text, size, spread = (x[use] for x in (shingle, text, size, spread))
            order = np.argsort(text, kind="stable")
            yield packed_rows(shingle[order], text[order], size[order], spread[order], text[order], parts, True)
    return gathered


def _prefixes(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts whose prefix holds a shingle of another text, with their
    shared shingles and those of them in the prefix, rarest first."""
    shingle, text, size, spread = _flat(batches)
    order = np.lexsort((shingle, spread, text))
    shingle, text, size, spread = (x[order] for x in (shingle, text, size, spread))
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
    shingle, text, size = shingle[new], text[new], size[new]
    first = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    shared = np.diff(np.append(first, len(text)))
    n = size[first].astype(np.int64)
    prefix = n - -(-n * 4 // 5) + 1 - (n - shared)
    keep = np.repeat(prefix > 0, shared)
    some = prefix > 0
    if not some.any():
        return
    shingle, shared, prefix = shingle[keep].view(np.int64), shared[some], prefix[some]
    bounds = np.append(0, np.cumsum(shared)).astype(np.int32)
    inside = np.arange(len(shingle)) - np.repeat(bounds[:-1], shared) < np.repeat(prefix, shared)
    yield pa.RecordBatch.from_arrays(
        [pa.array(text[first][some].view(np.int64)), pa.array(n[some].astype(np.int32)),
         pa.ListArray.from_arrays(bounds, pa.array(shingle)),
         pa.ListArray.from_arrays(np.append(0, np.cumsum(np.minimum(prefix, shared))).astype(np.int32),
                                  pa.array(shingle[inside]))],
        ["text", "size", "shared", "prefix"])


def shared_shingles(docs: DataFrame) -> DataFrame:
    """The texts that may link with another one; SHARED names the columns."""
    parts = shuffle_parts(docs)
    scattered = docs.select("text").mapInArrow(tidy(_scatter(parts)), PACKED)
    spread = by_part(scattered, parts, _spread(parts), PACKED)
    return by_part(spread, parts, _prefixes, SHARED)


def compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) with all their columns, na and nb, the sizes of the
    whole sets, and both, how many shingles the two share."""
    left = sets.select(F.col("text").alias("a"), F.col("size").alias("na"), F.col("shared").alias("sa"))
    right = sets.select(F.col("text").alias("b"), F.col("size").alias("nb"), F.col("shared").alias("sb"))
    return (pairs.join(left, "a").join(right, "b")
            .withColumn("both", F.size(F.array_intersect("sa", "sb"))).drop("sa", "sb"))


#: The sets of a compared pair are at least 80 % alike.
ALIKE = "100 * both >= 80 * (na + nb - both)"
#: The Jaccard distance of a compared pair.
DISTANCE = "1 - both / (na + nb - both)"
#: The largest distance of a link, with room for rounding.
REACH = 0.2 + 1e-9


def text_links(sets: DataFrame) -> DataFrame:
    """Links (a, b) between different texts; they connect exactly the texts
    that all links would connect."""
    groups = (sets.groupBy("size", "prefix").agg(F.min("text").alias("head")))
    members = (sets.select("text", "size", "prefix", F.size("shared").alias("n_shared"))
               .join(groups, ["size", "prefix"])
               .select("text", "head", "size", "prefix", "n_shared").checkpoint())
    # The place among all shingles of the text, unshared ones first.
    index = (members.where("text = head")
             .select("head", "size", "n_shared", F.posexplode("prefix").alias("place", "shingle"),
                     F.size("prefix").alias("n_prefix"))
             .select("shingle", "head", "size", "n_shared",
                     F.expr("size - (4 * size + 4) div 5 + 1 - n_prefix + place").alias("place")).checkpoint())
    # The text with the fewest shingles of its own is nearest to all others.
    first = (index.groupBy("shingle").agg(
        F.min(F.struct(F.expr("(size - n_shared) / size"), F.expr("-size"), "head", "size", "n_shared")).alias("first"),
        F.count("*").alias("n")))
    hubs = (index.join(first.where("n > 1"), "shingle")
            .select(F.col("first.head").alias("a"), F.col("head").alias("b"),
                    F.col("first.size").alias("na"), F.col("size").alias("nb"),
                    F.least("n_shared", "first.n_shared").alias("most")))
    pairs = (hubs.where("a != b and 9 * most >= 4 * (na + nb)").select("a", "b")
             .unionByName(members.where("text != head").select(F.col("head").alias("a"), F.col("text").alias("b")))
             .distinct())
    links = compared(pairs, sets).where(ALIKE).select("a", "b").checkpoint()
    return links.unionByName(links_between(sets, members, index, connected_components(links))).checkpoint()


def links_between(sets: DataFrame, members: DataFrame, index: DataFrame, joined: DataFrame) -> DataFrame:
    """The links (a, b) between texts of different components that are needed
    to connect what all links would connect.

    Jaccard distance obeys the triangle inequality.  Every text is compared
    with the centre of its own component, and centres of components that meet
    under a shingle with each other; texts of two components are compared only
    where these distances leave room for a link."""
    own = (members.join(joined, members.text == joined.node, "left")
           .select("text", "head", "size", "n_shared", F.coalesce("component", "text").alias("component"))
           .checkpoint())
    centres = (own.groupBy("component")
               .agg(F.min(F.struct(F.expr("(size - n_shared) / size"), F.expr("-size"), "text")).alias("c"))
               .select("component", F.col("c.text").alias("centre")))
    placed = own.select("text", "head", "component").join(centres, "component")
    away = compared(placed.where("text != centre").select(F.col("text").alias("a"), F.col("centre").alias("b")), sets)
    placed = (placed.join(away.select(F.col("a").alias("text"), F.expr(DISTANCE).alias("away")), "text", "left")
              .fillna(0.0, "away").checkpoint())
    centres = placed.groupBy("component", "centre").agg(F.max("away").alias("radius"))

    least = index.groupBy("shingle").agg(F.min("size").alias("least"))
    # A text whose shared shingles are too few for the smallest partner has no link here.
    cells = (index.join(least, "shingle")
             .where("9 * n_shared >= 4 * (size + greatest(least, (4 * size + 4) div 5))")
             .join(placed, "head")
             .select("shingle", "text", "component", "away", "size", "place",
                     F.expr("size - place").alias("after"))
             .checkpoint())
    met = cells.groupBy("shingle", "component").agg(
        F.min("size").alias("low"), F.max("size").alias("high"), F.max("after").alias("after")).checkpoint()
    # Two texts share nothing before the first shingle that both have, so under
    # it they share no more than what either has from there on.
    two = (met.alias("x").join(met.alias("y"), "shingle").where("x.component < y.component")
           .where("5 * x.high >= 4 * y.low and 5 * y.high >= 4 * x.low")
           .where("9 * least(x.after, y.after) >= 4 * (x.low + y.low)")
           .select("shingle", F.col("x.component").alias("ca"), F.col("y.component").alias("cb"),
                   F.col("y.low"), F.col("y.high"), F.col("y.after")).checkpoint())

    centre = lambda s: centres.select(F.col("component").alias(f"c{s}"), F.col("centre").alias(s),
                                      F.col("radius").alias(f"r{s}"))
    apart = (compared(two.select("ca", "cb").distinct().join(centre("a"), "ca").join(centre("b"), "cb"), sets)
             .withColumn("apart", F.expr(DISTANCE)).where(F.col("apart") <= REACH + F.col("ra") + F.col("rb"))
             .checkpoint())
    links = apart.where(ALIKE).select("a", "b")
    # Components whose centres connect them need no further link.
    merged = connected_components(apart.where(ALIKE).select(F.col("ca").alias("a"), F.col("cb").alias("b")))
    now = lambda s: merged.select(F.col("node").alias(f"c{s}"), F.col("component").alias(f"m{s}"))
    rest = (apart.select("ca", "cb", "apart", "rb").join(now("a"), "ca", "left").join(now("b"), "cb", "left")
            .where("coalesce(ma, ca) != coalesce(mb, cb)").select("ca", "cb", "apart", "rb"))
    side = lambda s: cells.select("shingle", *(F.col(c).alias(n + s) for c, n in (
        ("component", "c"), ("text", "t"), ("away", "d"), ("size", "n"), ("after", "q"))))
    # A text goes on only where it could link with some text of the other component.
    some = (two.join(rest, ["ca", "cb"]).join(side("a"), ["shingle", "ca"])
            .where(F.col("apart") <= REACH + F.col("da") + F.col("rb"))
            .where("5 * na >= 4 * low and 5 * high >= 4 * na")
            .where("9 * least(qa, after) >= 4 * (na + low)"))
    pairs = (some.join(side("b"), ["shingle", "cb"])
             .where(F.col("apart") <= REACH + F.col("da") + F.col("db"))
             .where("5 * least(na, nb) >= 4 * greatest(na, nb)")
             .where("9 * least(qa, qb) >= 4 * (na + nb)")
             .select(F.col("ta").alias("a"), F.col("tb").alias("b")).distinct())
    return links.unionByName(compared(pairs, sets).where(ALIKE).select("a", "b"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document the size of its shingle set and the smallest doc_id that
    links reach from it.

    A document without words, or with a null text, links with nothing.  Rows
    without a doc_id are linked like others; their component is the smallest
    id there is, or null."""
    sets = text_sets(docs).checkpoint()
    joined = connected_components(text_links(shared_shingles(docs).checkpoint()))
    own = (sets.join(joined, sets.text == joined.node, "left")
           .select("doc_id", "n_shingles", F.coalesce("component", "text").alias("root")).checkpoint())
    smallest = (own.where("root is not null").groupBy("root")
                .agg(F.min("doc_id").alias("component_id")).checkpoint())
    return (own.join(smallest, "root", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group that links connect, with all its columns.

    The one with the smallest doc_id stays, one without an id only where no
    other has one.  Ids may repeat: every row is judged by its own text, and of
    rows that are equal in both one stays.  All documents without words stay."""
    row = F.xxhash64("doc_id", "text")
    name = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", row.alias("row"))
    found = near_duplicates(docs.select(name.alias("doc_id"), "text")).where("n_shingles > 0")
    later = found.where("component_id != doc_id").select("doc_id.row")
    kept = docs.join(later, row == later.row, "left_anti")
    again = (found.where("component_id = doc_id").groupBy("doc_id.row").agg(F.count("*").alias("n"))
             .where("n > 1").select("row").checkpoint())
    if not again.isEmpty():
        one = docs.join(again, row == again.row, "left_semi").dropDuplicates(["doc_id", "text"])
        kept = kept.join(again, row == again.row, "left_anti").unionByName(one)
    return kept


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
