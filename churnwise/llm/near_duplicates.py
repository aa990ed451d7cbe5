"""Near-duplicate documents by DartMinHash signatures.

Every element of a weighted set owns a region as wide as its weight, and
darts land in it at random times, always the same for the same element.  Each
dart falls on one of SIGNATURE coordinates; the earliest dart on a coordinate
is its value.  Two sets then agree on a coordinate as often as they are
similar (weighted Jaccard), and most elements of a long text cost a single
hash, because only the first few darts are thrown at all.

Equal bands of coordinates put texts into one bucket.  In each bucket all
texts are first compared with one leader: the text that meets most others over
all buckets, such as the original of many edited copies.  That joins most
copies at the cost of one pair a text, checked on the shingle sets.

A copy of a copy may be too far from the leader.  So signatures of different
classes are compared within each bucket, which connects classes into groups, and
then all texts of a group that are in different classes are compared exactly.
Both steps work in blocks of bounded size and write only the pairs that join two
classes: thousands of texts just below the limit are compared, but their pairs
are not written.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.batches import gather_runs, text_slices
from churnwise.operators.components import connected_components
from churnwise.llm.rows import whole_row
from churnwise.llm.shingles import mix, shingles
from churnwise.session import new_work_dir

THRESHOLD = 0.8
# 24 bands of 4 coordinates: two texts of similarity 0.8 miss every band with odds of 3 in a million.
BANDS, ROWS = 24, 4
SIGNATURE = BANDS * ROWS
# Texts of a bucket whose signatures meet those of another block at once.
BLOCK = 1024
# Bytes of text in a block whose texts are compared exactly.
BLOCK_BYTES = 4 << 20
_STEP, _PLACE = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)


def dart_signatures(elements: np.ndarray, counts: np.ndarray, weights: np.ndarray | None = None, size: int = SIGNATURE) -> np.ndarray:
    """One row of ``size`` dart numbers for each set; ``counts`` tells how many of ``elements`` each set has.

    ``weights`` are whole numbers from 1 on (all 1 where not given).  A region is cut into cells of width 1, so a heavier
    element shares its first cells with a lighter one.  An empty set has a row of zeros.  Repeated elements count once.
    """
    owner = np.repeat(np.arange(len(counts)), counts)
    if weights is not None:
        cell = np.arange(weights.sum()) - np.repeat(np.cumsum(weights) - weights, weights)
        owner, elements = np.repeat(owner, weights), mix(np.repeat(elements, weights) + cell.astype(np.uint64) * _PLACE)
    cells = np.bincount(owner, minlength=len(counts))
    signature = np.zeros((len(counts), size), np.uint64)
    # So many darts hit every coordinate almost always; sets that miss one wait twice as long for more.
    until = size * (math.log(size) + 2) / np.maximum(cells, 1)
    open_sets = cells > 0
    while open_sets.any():
        throwing = np.flatnonzero(open_sets[owner])
        time, dart = np.zeros(len(throwing)), elements[throwing]
        slots, times, darts = [], [], []
        while len(throwing):
            dart = mix(dart + _STEP)
            time = time - np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
            in_time = time <= until[owner[throwing]]
            throwing, time, dart = throwing[in_time], time[in_time], dart[in_time]
            place = (mix(dart ^ _PLACE) % np.uint64(size)).astype(np.int64)
            slots.append(owner[throwing] * size + place)
            times.append(time)
            darts.append(dart)
        slot, time, dart = np.concatenate(slots), np.concatenate(times), np.concatenate(darts)
        best = np.full(signature.size, np.inf)
        np.minimum.at(best, slot, time)
        first = time == best[slot]
        signature.ravel()[slot[first]] = dart[first]
        full = np.isfinite(best.reshape(signature.shape)).all(1)
        open_sets &= ~full
        until[open_sets] *= 2
    return signature


def band_keys(signatures: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    parts = signatures.reshape(len(signatures), bands, -1)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2])
    for k in range(parts.shape[2]):
        keys = mix(keys * _STEP + parts[:, :, k])
    return keys.astype(np.int64)


def _signed(docs: DataFrame) -> DataFrame:
    """node, its band keys and the low byte of each signature value for every row; texts without words share one bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 2 << 20):
            signatures = dart_signatures(*shingles(batch.column("text")))
            keys = band_keys(signatures)
            bounds = pa.array(np.arange(len(keys) + 1, dtype=np.int32) * BANDS)
            low = pa.array([x.tobytes() for x in signatures.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.ListArray.from_arrays(bounds, pa.array(keys.ravel())), low], ["node", "bands", "low"])

    return docs.mapInArrow(run, "node bigint, bands array<bigint>, low binary")


def least_equal(threshold: float) -> int:
    """Equal signature values that two texts of similarity ``threshold`` have at least, but for odds of one in a million."""
    odds, k = 0.0, 0
    while k < SIGNATURE and (odds := odds + math.comb(SIGNATURE, k) * threshold**k * (1 - threshold) ** (SIGNATURE - k)) < 1e-6:
        k += 1
    return k


def spanning_pairs(component: np.ndarray, n_left: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Pairs of alike members, as (member, its partners), that are enough to join their components.

    The first ``n_left`` members meet the others, or each other where there are no others.  ``alike`` tells which of some
    members are like one.  Members that are in one component by now are not compared.
    """
    label, n = component.copy(), len(component)
    for k in range(n_left):
        first = k + 1 if n_left == n else n_left
        at = first + np.flatnonzero(label[first:] != label[k])
        at = at[alike(k, at)] if len(at) else at
        if len(at):
            joined, one = np.unique(label[at], return_index=True)
            label[np.isin(label, joined)] = label[k]
            yield k, at[one]


def _met(members: DataFrame, group: str, blocks: DataFrame, columns: list[str]) -> DataFrame:
    """One row for every two blocks of a group, and for each block alone, with ``columns`` of their members.

    ``blocks`` tells into how many blocks (n) the members of a group are dealt.
    """
    dealt = members.join(blocks, group).withColumn("block", F.pmod(F.xxhash64("node"), "n"))
    lists = dealt.groupBy(group, "n", "block").agg(F.collect_list(F.struct(*columns)).alias("members"))
    met = lists.withColumn("with", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1)))
    pair = [F.col(group), F.least("block", "with").alias("i"), F.greatest("block", "with").alias("j")]
    return met.groupBy(*pair).agg(F.collect_list(F.struct("members")).alias("blocks")).select("blocks")


def _blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.StructArray, int]]:
    """The members of each row of :func:`_met`, and how many of them the first block has."""
    for batch in batches:
        for row in batch.column("blocks"):
            members = row.values.field("members")
            yield members.flatten(), len(members[0])


def _equal_values(members: pa.StructArray, least: int) -> Callable[[int, np.ndarray], np.ndarray]:
    low = np.frombuffer(b"".join(members.field("low").to_pylist()), np.uint8).reshape(-1, SIGNATURE)
    return lambda k, at: np.count_nonzero(low[at] == low[k], axis=1) >= least


def _near_groups(members: DataFrame, threshold: float) -> DataFrame:
    """Components (node) that signatures connect, with the ``component`` that names their group.

    ``members`` has bucket, node, component and low.  In each bucket only as many pairs are written as join its components.
    """
    least = least_equal(threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, n_left in _blocks_of(batches):
            component = found.field("component").to_numpy()
            for k, at in spanning_pairs(component, n_left, _equal_values(found, least)):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), component[k])), pa.array(component[at])], ["a", "b"])

    sizes = members.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).alias("n"), (F.min("component") < F.max("component")).alias("open"))
    met = _met(members, "bucket", sizes.filter("open").drop("open"), ["node", "component", "low"])
    return connected_components(met.mapInArrow(run, "a bigint, b bigint"))


def _exactly_similar(texts: pa.Array, threshold: float) -> Callable[[int, np.ndarray], np.ndarray]:
    """A test of which texts have a Jaccard similarity of ``threshold`` or more with one of them, on their sets of shingles."""
    values, counts = shingles(texts)
    ids = np.unique(values, return_inverse=True)[1]
    owner = np.repeat(np.arange(len(counts)), counts)
    sets = np.unique(owner * (len(ids) + 1) + ids)
    owner, ids = sets // (len(ids) + 1), sets % (len(ids) + 1)
    sizes = np.bincount(owner, minlength=len(counts))
    starts = np.cumsum(sizes) - sizes
    marked = np.zeros(int(ids.max(initial=-1)) + 1, bool)

    def similar(k: int, at: np.ndarray) -> np.ndarray:
        own = ids[starts[k] : starts[k] + sizes[k]]
        marked[own] = True
        hits = np.append(0, np.cumsum(marked[gather_runs(ids, starts[at], sizes[at])]))
        marked[own] = False
        common = np.diff(hits[np.cumsum(sizes[at])], prepend=0)
        return common >= threshold * (sizes[k] + sizes[at] - common)

    return similar


def _links_within(grouped: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of similar texts that join the components of each group; ``grouped`` has group, node, component, low, text.

    Each text is sent once for every block of its group, which has about BLOCK_BYTES of text.
    """
    least = least_equal(threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, n_left in _blocks_of(batches):
            node, component = (found.field(name).to_numpy() for name in ("node", "component"))
            near, similar = _equal_values(found, least), _exactly_similar(found.field("text"), threshold)

            def alike(k: int, at: np.ndarray) -> np.ndarray:
                keep = near(k, at)
                keep[keep] = similar(k, at[keep])
                return keep

            for k, at in spanning_pairs(component, n_left, alike):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), node[k])), pa.array(node[at])], ["a", "b"])

    sizes = grouped.groupBy("group").agg(F.ceil((F.sum(F.octet_length("text")) + 1) / BLOCK_BYTES).alias("n"))
    return _met(grouped, "group", sizes, ["node", "component", "low", "text"]).mapInArrow(run, "a bigint, b bigint")


def _similar(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Those pairs (a, b) of nodes whose shingle sets have a Jaccard similarity of ``threshold`` or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices([whole], "text_b", 2 << 20):
                left, right = (
                    np.split(values, np.cumsum(counts)[:-1])
                    for values, counts in (shingles(batch.column(name)) for name in ("text_a", "text_b"))
                )
                keep = []
                for x, y in zip(left, right):
                    x, y = np.unique(x), np.unique(y)
                    common = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
                    keep.append(common >= threshold * (len(x) + len(y) - common))
                yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    a, b = (texts.select(F.col("node").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    return pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a bigint, b bigint")


def classes(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The class of every distinct text that has one: node, component.

    A node is the xxhash64 of a text (null counts as empty); a text that is like no other is left out.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "near-duplicates")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    texts = docs.select(text_key().alias("node"), F.coalesce("text", F.lit("")).alias("text"))
    signed = written(_signed(texts), "signed")
    members = signed.select("node", F.posexplode("bands").alias("band", "bucket")).distinct()
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    members = written(members.join(shared, "bucket"), "members")
    reach = members.groupBy("node").agg(F.sum("size").alias("reach"))
    members = members.drop("size").join(reach, "node")
    # Distinct texts that may have a link, once each.
    some = texts.join(reach.select("node"), "node", "left_semi").groupBy("node").agg(F.max("text").alias("text"))
    some = written(some, "texts")

    leaders = members.groupBy("bucket").agg(F.max(F.struct("reach", "node")).getField("node").alias("leader"))
    led = members.join(leaders, "bucket").filter("node != leader")
    pairs = led.select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()
    links = written(_similar(pairs, some, threshold), "links")
    found = connected_components(links)

    # Two similar texts that are still apart meet again in a group of components that signatures connect.
    low = signed.groupBy("node").agg(F.max("low").alias("low"))
    component = F.coalesce("component", "node")
    own = members.select("bucket", "node").join(found, "node", "left").withColumn("component", component).join(low, "node")
    groups = written(_near_groups(own, threshold).select(F.col("node").alias("component"), F.col("component").alias("group")), "groups")
    grouped = some.join(found, "node", "left").withColumn("component", component).join(groups, "component").join(low, "node")
    more = written(_links_within(written(grouped, "grouped"), threshold), "more-links")
    return found if more.isEmpty() else connected_components(links.unionAll(more))


def text_key():
    """64-bit key of a whole text; two different texts among n share one with odds of n * n / 2 ** 65."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: doc_id, class_id (smallest doc_id of its class), class_size (documents in it).

    Exact copies are always in one class, and so are all texts without words, null ones included.  Repeated rows give a
    row each.  A class whose doc_ids are all null has a null class_id.
    """
    keyed = docs.select(F.col("doc_id").cast("bigint"), text_key().alias("node"))
    per_text = keyed.groupBy("node").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    named = per_text.join(classes(docs, threshold), "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = named.groupBy("component").agg(F.min("first").alias("class_id"), F.sum("n").alias("class_size"))
    return keyed.join(named.select("node", "component"), "node").join(sizes, "component").select("doc_id", "class_id", "class_size")


def keep_one_of_each(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One document of every class, the one with the smallest doc_id (null last), with all its columns.

    Of rows that agree in doc_id and text one is kept.
    """
    keyed = docs.select(F.col("doc_id").cast("bigint").alias("doc"), text_key().alias("node"), whole_row(docs))
    rows = keyed.groupBy("doc", "node").agg(F.count("*").alias("n"))
    named = rows.join(classes(docs, threshold), "node", "left")
    order = F.struct(F.col("doc").isNull().alias("no_id"), "doc", "node", "n")
    best = named.groupBy(F.coalesce("component", "node").alias("c")).agg(F.min(order).alias("b"))
    best = best.select(F.col("b.doc").alias("best_doc"), F.col("b.node").alias("best_node"), "b.n")
    kept = keyed.join(best, F.col("doc").eqNullSafe(F.col("best_doc")) & (F.col("node") == F.col("best_node")))
    once = kept.filter("n = 1").select("row.*")
    return once.unionAll(kept.filter("n > 1").dropDuplicates(["doc", "node"]).select("row.*"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
