"""Find documents that share most of their word shingles.

Every text becomes the set of hashes of its runs of consecutive words.  Equal sets are one class.  The
smallest hashes of a set are its sketch: of two sets with a Jaccard similarity of 0.8, nearly all sketch values agree.

1. Inverted lists of the sketch values show which values several classes hold.  A class whose values
   are mostly its own has no partner; this leaves out texts that only share a passage.
2. Of the others, each keeps its rarest shared values.  Two similar classes have one of these in common, so
   connected lists form groups outside which no link is possible.
3. Inside a group, the sketch of the union of two sets estimates their similarity, and full sets decide.  Large groups are
   cut into blocks that meet through some leading members; whatever is not yet joined to the bulk of its
   group is then compared with every block.

Links are never written out pair by pair: each block returns just enough of them to connect what belongs together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.llm.components import components
from paymart.llm.frames import stored

WORDS = 5
#: Hashes in a sketch, and how many of them similar sets share but for one pair in ten million.
SKETCH, AGREEING = 48, 22
#: Two sets are linked if their intersection is at least this part of their union.
SIMILARITY = (4, 5)
#: Limits of what one task compares with itself.
BLOCK_SETS, BLOCK_HASHES = 1500, 1_500_000
#: Hashes of the small groups that are handed to Python together.
BUNDLE_HASHES = 100_000
#: Members of a large group, on average, that every block of the group gets to see.
LEADERS = 64
#: Bits of the filter that keeps most texts without a partner out of the shuffle; 16 MB at any size of the corpus.
FILTER_BITS = 1 << 27

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTERS = np.random.RandomState(17).randint(1, 2**62, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_LETTERS[65:91] = _LETTERS[97:123]  # A-Z count as a-z
_LETTERS[_SPACE] = 0
_STEP = np.uint64(0x9E3779B97F4A7C15)

SIGNATURE = "n_shingles bigint, node binary, sketch array<bigint>"
LINK = "a binary, b binary"


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers(count: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate(([np.uint64(1)], np.full(count, _STEP))))


_SHORT = _powers(256)


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct 63-bit hashes of the runs of ``words`` words.

    Words are separated by ASCII white space, and A-Z are folded to a-z.  A text of fewer words is one run, one without
    words has none.
    """
    data = np.frombuffer((text or "").encode(), np.uint8)
    blank = _SPACE[data]
    starts = np.flatnonzero(~blank & np.concatenate(([True], blank[:-1]))) if len(data) else data
    if not len(starts):
        return np.empty(0, np.int64)
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    longest = int(lengths.max())
    powers = _SHORT if longest <= len(_SHORT) else _powers(longest)
    hashes = _mixed(np.add.reduceat(_LETTERS[data[starts[0] :]] * powers[place], starts - starts[0]))
    size = min(words, len(hashes))
    run = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        run = run * _STEP + hashes[i : len(hashes) - size + 1 + i]
    return np.unique(_mixed(run) >> np.uint64(1)).astype(np.int64)


def set_name(hashes: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(hashes.tobytes())


def signature(text: Column, words: int) -> Column:
    """Number of shingles, name of their set (null if there are none) and its sketch."""

    @F.pandas_udf(SIGNATURE)
    def sign(texts: pd.Series) -> pd.DataFrame:
        sets = (shingles(one, words) for one in texts)
        rows = [(len(s), set_name(s) if len(s) else None, s[:SKETCH]) for s in sets]
        return pd.DataFrame(rows, columns=["n_shingles", "node", "sketch"])

    return sign(text)


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many hashes each set of ``left`` shares with each of ``right``; both hold sorted distinct hashes."""
    out = np.zeros((len(left), len(right)), np.float32)
    values, column = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    row = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in [*left, *right]])
    first = row < len(left)
    on_both = np.zeros(len(values), np.int8)
    on_both[column[first]] |= 1
    on_both[column[~first]] |= 2
    place = np.cumsum(on_both == 3) - 1
    useful = on_both[column] == 3
    row, column, first = row[useful], place[column[useful]], first[useful]
    order = np.argsort(column, kind="stable")
    row, column, first = row[order], column[order], first[order]
    width = 4096
    for start in range(0, int(place[-1]) + 1 if len(place) else 0, width):
        a, b = np.searchsorted(column, (start, start + width))
        r, c, f = row[a:b], column[a:b] - start, first[a:b]
        size = min(width, int(place[-1]) + 1 - start)
        x, y = np.zeros((len(left), size), np.float32), np.zeros((len(right), size), np.float32)
        x[r[f], c[f]] = 1
        y[r[~f] - len(left), c[~f]] = 1
        out += x @ y.T
    return out


def estimated_similarity(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Jaccard similarity of each set of ``left`` with each of ``right``, judged by their sketches.

    Up to the lesser of their last values, two sketches name every hash of both sets.  These are the smallest hashes of
    the union, ``SKETCH`` of them or more, and the shared part of them is the estimate.  It is exact for sets that fit into
    their sketches.
    """
    shared = overlaps([s[:SKETCH] for s in left], [s[:SKETCH] for s in right])
    everything = np.iinfo(np.int64).max
    known = [[s[SKETCH - 1] if len(s) > SKETCH else everything for s in sets] for sets in (left, right)]
    of_left = np.stack([np.searchsorted(s[:SKETCH], known[1], "right") for s in left])
    of_right = np.stack([np.searchsorted(s[:SKETCH], known[0], "right") for s in right], axis=1)
    return shared / np.maximum(of_left + of_right - shared, 1)


def linked(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Which sets of ``left`` and ``right`` are similar enough, as a matrix.

    Sets are compared in full only if their sketches promise enough similarity with a partner other than themselves.
    """
    likely = estimated_similarity(left, right) >= AGREEING / SKETCH
    itself = likely.diagonal().copy()
    if left is right:
        np.fill_diagonal(likely, False)
    rows, columns = np.flatnonzero(likely.any(1)), np.flatnonzero(likely.any(0))
    out = np.zeros(likely.shape, bool)
    if len(rows) and len(columns):
        shared = overlaps([left[i] for i in rows], [right[i] for i in columns])
        sizes = np.array([len(left[i]) for i in rows])[:, None] + np.array([len(right[i]) for i in columns])[None, :]
        part, whole = SIMILARITY
        out[np.ix_(rows, columns)] = whole * shared >= part * (sizes - shared)
    out &= likely
    if left is right:
        np.fill_diagonal(out, itself)
    return out


def _forest(names: list[bytes], similar: np.ndarray) -> list[tuple[bytes, bytes]]:
    """Links that connect whatever ``similar`` connects, one less than there are members."""
    links, waiting = [], np.ones(len(names), bool)
    for start in range(len(names)):
        if not waiting[start]:
            continue
        waiting[start], queue = False, [start]
        while queue:
            at = queue.pop()
            new = np.flatnonzero(similar[at] & waiting)
            waiting[new] = False
            queue.extend(new)
            links.extend((names[at], names[i]) for i in new)
    return links


def _links_within(rows: pd.DataFrame) -> pd.DataFrame:
    links = []
    for _, group in rows.groupby("group", sort=False):
        group = group.drop_duplicates("node")
        if len(group) > 1:
            sets = list(group["hashes"])
            links += _forest(list(group["node"]), linked(sets, sets))
    return pd.DataFrame(links, columns=["a", "b"])


def _links_across(rows: pd.DataFrame) -> pd.DataFrame:
    """Links of the loose members with a block: one for each part of the group that they touch."""
    loose, block = rows[rows["loose"]], rows[~rows["loose"]]
    links = []
    if len(loose) and len(block):
        names, parts = block["node"].to_numpy(), block["part"].to_numpy()
        for name, similar in zip(loose["node"], linked(list(loose["hashes"]), list(block["hashes"])), strict=True):
            touched = np.flatnonzero(similar)
            first = pd.Series(touched).groupby(parts[touched]).first() if len(touched) else touched
            links.extend((name, names[i]) for i in first if names[i] != name)
    return pd.DataFrame(links, columns=["a", "b"])


def candidate_groups(classes: DataFrame) -> DataFrame:
    """``node, group`` of the classes (``node, n_shingles, sketch``) that may be similar to another."""
    entries = classes.select("node", "n_shingles", F.explode("sketch").alias("value"))
    held = entries.groupBy("value").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    part, whole = SIMILARITY
    need = F.when(F.col("n_shingles") * whole >= SKETCH * part, F.lit(AGREEING)).otherwise(
        F.ceil(F.col("n_shingles") * part / whole)
    )
    # Two similar classes share `need` values or more, so one of them is among the size - need + 1 rarest of
    # each.  Values of one class alone are the rarest of all.
    common = (
        entries.join(held, "value")
        .groupBy("node", "n_shingles")
        .agg(F.sort_array(F.collect_list(F.struct("holders", "value"))).alias("shared"))
        .withColumn("spare", (F.size("shared") - need + 1).cast("int"))
        .where("spare > 0")
        .select("node", F.explode(F.slice("shared.value", F.lit(1), F.col("spare"))).alias("value"))
    )
    common = stored(common, "shared-shingles")
    first = common.groupBy("value").agg(F.min("node").alias("first"))
    edges = common.join(first, "value").select(F.col("node").alias("a"), F.col("first").alias("b"))
    return components(edges).select("node", F.col("root").alias("group"))


def may_hold(members: DataFrame, first: Column) -> Column:
    """Whether ``first`` may be one of those in ``members``; wrong for few others as long as these are few.

    A filter of one bit for each hash.  It has the same size for any corpus and is never wrong about a member.
    """
    place = lambda key: F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    places = members.select(place(F.col("first")).alias("place"))
    parts = places.groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")
    )
    # Bucket 1 begins with place 1, bucket 0 holds only place 0.
    bits = np.zeros((FILTER_BITS // 32768 + 1, 4096), np.uint8)
    for row in parts.collect():
        bits[row["bucket"]] = np.frombuffer(row["bits"], np.uint8)
    known = members.sparkSession.sparkContext.broadcast(bits.ravel())

    @F.pandas_udf("boolean")
    def there(buckets: pd.Series, positions: pd.Series) -> pd.Series:
        return pd.Series((known.value[buckets.to_numpy() * 4096 + positions.to_numpy() // 8] >> (positions.to_numpy() % 8)) & 1 == 1)

    return there(F.bitmap_bucket_number(place(first)), F.bitmap_bit_position(place(first)))


def similar_classes(docs: DataFrame, classes: DataFrame, words: int) -> DataFrame:
    """``node, root`` of all classes that are linked with another one."""
    groups = candidate_groups(classes).join(classes.select("node", "first", "n_shingles"), "node")
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("members"), F.sum("n_shingles").alias("hashes"))
    blocks = F.greatest(F.ceil(F.col("members") / BLOCK_SETS), F.ceil(F.col("hashes") / BLOCK_HASHES)).cast("int")
    members = stored(groups.join(sizes.withColumn("blocks", blocks), "group"), "similar-groups")

    @F.pandas_udf("node binary, hashes array<bigint>")
    def full_set(texts: pd.Series) -> pd.DataFrame:
        sets = [shingles(text, words) for text in texts]
        return pd.DataFrame({"node": [set_name(s) for s in sets], "hashes": sets})

    # One text stands for each class; rows that repeat it are folded before they are shuffled.
    own = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("first"), "text")
    texts = own.where(may_hold(members, F.col("first"))).groupBy("first").agg(F.first("text").alias("text"))
    full = texts.join(members, "first").select("group", "members", "blocks", full_set("text").alias("full"))
    sets = stored(full.select("full.node", "group", "members", "blocks", "full.hashes"), "similar-sets")
    total = members.where("blocks = 1").agg(F.sum("n_shingles")).first()[0] or 0
    bundles = total // BUNDLE_HASHES + 1
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    small = sets.where("blocks = 1").withColumn("bundle", F.pmod(F.xxhash64("group"), F.lit(bundles)).cast("string"))
    small = small.withColumn("block", F.lit(0).cast("bigint"))
    leads = F.pmod(F.xxhash64("node", F.lit(1)), F.col("members")) < LEADERS
    seen_by = F.when(leads, F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).otherwise(F.array(block))
    large = sets.where("blocks > 1").withColumn("bundle", F.hex("group")).withColumn("block", F.explode(seen_by))
    within = small.unionByName(large).select("bundle", "block", "group", "node", "hashes")
    links = stored(within.groupBy("bundle", "block").applyInPandas(_links_within, LINK), "similar-links")
    joined = stored(components(links), "similar-classes")
    parts = stored(_parts(sets.where("blocks > 1"), joined), "group-parts")
    if parts.where("loose").isEmpty():
        return joined
    known = joined.select(F.col("node").alias("a"), F.col("root").alias("b"))
    return components(known.unionByName(_loose_links(sets, parts)))


def _parts(sets: DataFrame, joined: DataFrame) -> DataFrame:
    """The part of its group that each member is joined to, and whether it lies outside the bulk: the largest part."""
    members = sets.select("node", "group", "blocks", F.size("hashes").alias("size"))
    parts = members.join(joined, "node", "left").withColumn("part", F.coalesce("root", "node")).drop("root")
    bulk = parts.groupBy("group", "part").count().groupBy("group").agg(F.max_by("part", "count").alias("bulk"))
    return parts.join(bulk, "group").withColumn("loose", F.col("part") != F.col("bulk")).drop("bulk")


def _loose_links(sets: DataFrame, parts: DataFrame) -> DataFrame:
    """Links between the members of large groups that lie outside the bulk of their group and all others."""
    count = parts.where("loose").groupBy("group").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_SETS), F.ceil(F.sum("size") / BLOCK_HASHES)).alias("cuts")
    )
    rows = parts.join(count, "group").join(sets.select("node", "hashes"), "node")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("bigint")
    columns = ["group", "node", "part", "hashes", "loose"]
    zero = F.lit(0).cast("bigint")
    left = rows.where("loose").select(
        *columns, F.pmod(F.xxhash64("node"), "cuts").alias("cut"), F.explode(F.sequence(zero, F.col("blocks") - 1)).alias("block")
    )
    right = rows.select(
        *columns[:4], F.lit(False).alias("loose"), F.explode(F.sequence(zero, F.col("cuts") - 1)).alias("cut"), own.alias("block")
    )
    return left.unionByName(right).groupBy("group", "cut", "block").applyInPandas(_links_across, LINK)


def near_duplicates(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """One row per document: ``doc_id, text_hash, n_shingles, component_id``.

    ``component_id`` is the least id that a document reaches over links; documents without words, and null texts, reach
    only themselves.  Rows that repeat an id are documents of their own.  A component without any id has a null
    ``component_id``.
    """
    return _rooted(docs, words).drop("root")


def _rooted(docs: DataFrame, words: int) -> DataFrame:
    """The rows of ``near_duplicates`` with the ``root`` of their component, null for documents without words."""
    signed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), signature(F.col("text"), words).alias("s"))
    rows = stored(signed.select("doc_id", "text_hash", "s.*"), "signatures")
    classes = (
        rows.where("node IS NOT NULL")
        .groupBy("node", "n_shingles")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min(F.struct("doc_id", "text_hash")).alias("first"),
            F.first("sketch").alias("sketch"),
        )
    )
    classes = stored(classes, "shingle-sets")
    roots = stored(similar_classes(docs, classes, words), "similar-classes")
    named = classes.select("node", "doc_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    found = named.join(least, "root").select("node", "component_id", "root")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.join(found, "node", "left").select(
        "doc_id", "text_hash", "n_shingles", component.alias("component_id"), "root"
    )


def without_near_duplicates(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """The document with the least id of each component, with its own columns; of repeated rows one.

    Among equal ids the least hash of the text decides; a document without an id stays only if its component has none.
    """
    alone = F.when(F.col("root").isNull(), F.struct("doc_id", "text_hash")).alias("alone")
    least = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash")).alias("least")
    kept = _rooted(docs, words).groupBy("root", alone).agg(least).select("least.doc_id", "least.text_hash")
    text_hash = F.xxhash64(docs["text"])
    same = docs["doc_id"].eqNullSafe(kept["doc_id"]) & (text_hash == kept["text_hash"])
    return docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])
