"""Near-duplicate documents: MinHash bands find candidates, odd sketches sift them, full sets decide.

1. One pass over the texts gives each document the size and a 128-bit
   fingerprint of its shingle set, band keys over MinHash samples, and an *odd
   sketch*: a map of 2048 bits in which each of up to 2048 further samples, the
   least hash of each bin, flips one bit.  The number of ones in the XOR of two
   sketches tells how many samples differ, most precisely at high similarity.
2. Documents with equal sets form one class and are represented by one of them.
3. In every band bucket each member is held against one member of the bucket's
   largest component; of all these a member keeps the one whose sketch is
   nearest, and the pair is confirmed on both full sets.  Such rounds repeat with
   other random members while they shrink what is left to compare.
4. Buckets that still hold several components compare the members outside the
   largest one with all others by sketch, so no link between components that
   share a bucket is lost.  A pair is listed in the first bucket it shares, and
   pairs inside a component never.  Around the middle of a large component, where
   sketches would leave almost all pairs, the full sets are compared by what tells
   them from that middle (see ``crowds``).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitparade.llm import bloom, textbytes
from hitparade.llm.components import connected_components
from hitparade.llm.crowds import crowd_links
from hitparade.llm.staging import written

#: 25 bands of 5 samples: a pair of similarity 0.8 shares no bucket with probability 5e-5.
BANDS, ROWS = 25, 5
SAMPLES = BANDS * ROWS
#: Bits of a sketch, and bins of hashes that give one sample each.
BITS = 2048
SKETCH_WORDS = BITS // 64
#: Standard deviations above the expected ones at the wanted similarity: a true pair is lost with 3e-5.
SURE = 4
#: Members of a bucket from which on the middle of its largest component is compared by differences.
CROWD = 100

_MULTIPLIERS = np.random.default_rng(7).integers(0, 2**63, SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)

SIGNATURE = ("doc_id long, n_shingles long, set_hi long, set_lo long, "
             + ", ".join(f"sketch_{i} long" for i in range(SKETCH_WORDS)) + ", bands array<long>")


def _shingle_sets(texts: textbytes.Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of a block and the bounds of each row's share.

    A text with fewer than ``size`` words has its whole word sequence as one shingle.
    """
    texts = texts.lowered()
    words = textbytes.words(texts)
    hashes = textbytes.RangeHash(texts.data)(words.starts, words.ends)
    found, rows = textbytes.shingles(hashes, words.rows, size)
    counts = words.counts(len(texts))
    for n in range(1, size):
        short = (counts == n)[words.rows]
        whole, at = textbytes.shingles(hashes[short], words.rows[short], n)
        found, rows = np.concatenate([found, textbytes.mix(whole + np.uint64(n))]), np.concatenate([rows, at])
    found, rows = textbytes.unique_per_row(textbytes.mix(found), rows)
    return found, np.searchsorted(rows, np.arange(len(texts) + 1))


def _signatures(texts: textbytes.Texts, size: int) -> dict[str, np.ndarray]:
    """Columns of SIGNATURE for one block, without the id."""
    found, bounds = _shingle_sets(texts, size)
    full, n = np.flatnonzero(np.diff(bounds)), len(texts)
    starts = bounds[full]
    out = {"n_shingles": np.diff(bounds)}
    for name, values in (("set_hi", found), ("set_lo", textbytes.mix(found ^ np.uint64(0xA5A5A5A5A5A5A5A5)))):
        out[name] = np.zeros(n, np.uint64)
        if len(full):
            out[name][full] = textbytes.mix(np.add.reduceat(values, starts))
    sketch, bands = np.zeros((n, SKETCH_WORDS), np.uint64), np.zeros((n, BANDS), np.uint64)
    for k in range(SAMPLES if len(full) else 0):
        least = textbytes.mix(np.minimum.reduceat(found * _MULTIPLIERS[k], starts) + np.uint64(k))
        bands[full, k // ROWS] = textbytes.mix(bands[full, k // ROWS] + least)
    rows = np.repeat(np.arange(n), np.diff(bounds))
    bins = found // np.uint64(2**64 // BITS)
    first = np.ones(len(found), bool)
    first[1:] = (bins[1:] != bins[:-1]) | (rows[1:] != rows[:-1])
    bit = textbytes.mix(found[first]) % np.uint64(BITS)
    np.bitwise_xor.at(sketch, (rows[first], (bit // np.uint64(64)).astype(int)), np.uint64(1) << bit % np.uint64(64))
    return out | {f"sketch_{i}": sketch[:, i] for i in range(SKETCH_WORDS)} | {"bands": bands}


def signatures(docs: DataFrame, shingle: int = 5) -> DataFrame:
    """One row of SIGNATURE per row of ``docs`` (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in textbytes.blocks(batch.column("text")):
                got = _signatures(texts, shingle)
                bands = got.pop("bands").view(np.int64)
                columns = {"doc_id": batch.column("doc_id").slice(texts.first, len(texts))}
                columns |= {k: pa.array(v.view(np.int64)) for k, v in got.items()}
                ends = np.arange(len(texts) + 1, dtype=np.int32) * BANDS
                columns["bands"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel()))
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SIGNATURE)


def shingle_sets(docs: DataFrame, shingle: int = 5) -> DataFrame:
    """(doc_id, shingles array<long>): the full set of every row, as hashes of 64 bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in textbytes.blocks(batch.column("text")):
                found, bounds = _shingle_sets(texts, shingle)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(texts.first, len(texts)),
                    "shingles": pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)),
                                                         pa.array(found.view(np.int64)))})

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, shingles array<long>"))


def _differing_bits(left: str, right: str) -> Column:
    ones = [F.bit_count(F.col(f"{left}.sketch_{i}").bitwiseXOR(F.col(f"{right}.sketch_{i}")))
            for i in range(SKETCH_WORDS)]
    return reduce(add, ones)


def _most_bits(size: Column, percent: int) -> Column:
    """The most bits in which sketches of two sets of ``size`` with the similarity differ.

    Of the bins that the union fills, a share of 1 - similarity has different
    samples.  Each flips one bit, or two where both sets fill the bin.
    """
    alike = percent / 100
    union = 2 * size / (1 + alike)
    samples = BITS * (1 - F.exp(-union / BITS))
    both = 1 - F.exp(-size / BITS)
    flips = (1 - alike) * samples * (1 + both)
    steady = F.exp(-4 * flips / BITS)
    mean = BITS / 2 * (1 - F.sqrt(steady))
    by_chance = BITS / 4 * (1 - steady) - flips * steady
    by_sample = (1 - alike) * samples * (alike * (1 - samples / union) * (1 + both) ** 2 + both * (1 - both)) * steady
    return F.ceil(mean + SURE * F.sqrt(F.greatest(by_chance + by_sample, F.lit(0.0)))).cast("int")


def _sketches_near(left: str, right: str) -> Column:
    return _differing_bits(left, right) <= F.greatest(f"{left}.most_bits", f"{right}.most_bits")


def _sizes_allow(left: str, right: str, percent: int) -> Column:
    """Sets of too different sizes cannot reach the similarity."""
    a, b = F.col(f"{left}.n_shingles"), F.col(f"{right}.n_shingles")
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _sets_of(ids: DataFrame, docs: DataFrame, shingle: int) -> DataFrame:
    """Full sets of the documents in ``ids`` (doc_id), and of few others."""
    wanted = bloom.possible(docs.select("doc_id", "text"), "doc_id", bloom.build(ids, "doc_id"))
    return written(shingle_sets(wanted, shingle), "shingle_sets")


def confirm(pairs: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have a Jaccard similarity of ``percent`` or more."""
    sets = _sets_of(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), docs, shingle)
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b")
            .where(common * 100 >= (F.size("set_a") + F.size("set_b") - common) * percent)
            .select("a", "b"))


def _open_buckets(members: DataFrame, links: DataFrame, number: int) -> tuple[DataFrame, DataFrame]:
    """Members with their component, and the buckets that hold several components.

    A bucket has its size n, its largest component (main, of n_main members) and
    one member of that (leader, with its sketch s), another one for each ``number``.
    """
    parts = connected_components(links).withColumnRenamed("id", "doc_id")
    placed = written(members.join(parts, "doc_id", "left")
                     .withColumn("component", F.coalesce("component", "doc_id")), "placed")
    one = F.struct(F.xxhash64("doc_id", "band", F.lit(number)), F.col("doc_id").alias("leader"), "s")
    shares = placed.groupBy("band", "key", "component").agg(F.count("*").alias("n_main"), F.min(one).alias("one"))
    largest = F.max(F.struct("n_main", F.xxhash64("component", "band"), F.col("component").alias("main"), "one"))
    buckets = (shares.groupBy("band", "key").agg(largest.alias("top"), F.sum("n_main").alias("n"))
               .where("top.n_main < n").select("band", "key", "n", "top.n_main", "top.main", "top.one.leader", "top.one.s"))
    return placed, written(buckets, "open_buckets")


def _middles(placed: DataFrame, buckets: DataFrame) -> DataFrame:
    """(main, middle, c): of each component that is the largest in a crowded bucket, the member that meets most others.

    ``c`` is its sketch.  There is at most one row for every ``CROWD`` members.
    """
    crowded = buckets.groupBy("main").agg(F.max("n").alias("n")).where(F.col("n") >= CROWD).select("main")
    met = (placed.join(buckets.select("band", "key", "main", "n"), ["band", "key"]).where("component = main")
           .join(F.broadcast(crowded), "main").groupBy("main", "doc_id").agg(F.sum("n").alias("met"), F.min("s").alias("c")))
    top = F.max(F.struct("met", F.col("doc_id").alias("middle"), "c")).alias("top")
    return written(met.groupBy("main").agg(top).select("main", "top.middle", "top.c"), "middles")


def _links_in_crowds(rest: DataFrame, middles: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links between members of ``rest`` that are close to the middle of the same component."""
    close = written(rest.where("close").select(F.col("main").alias("crowd"), "doc_id", "component", "s").distinct(), "close")
    sets = _sets_of(close.select("doc_id"), docs, shingle)
    first = (middles.join(sets, F.col("middle") == F.col("doc_id")).groupBy(F.col("main").alias("crowd"))
             .agg(F.min("shingles").alias("centre")))
    links, spread = crowd_links(close.join(sets, "doc_id"), written(first, "first_centres"), percent)
    spread = written(spread, "differences")
    pairs = (spread.where("outer").alias("o").join(spread.where("inner").alias("m"), (F.col("o.crowd") == F.col("m.crowd"))
             & (F.col("o.element") == F.col("m.element")) & (F.col("o.place") != F.col("m.place"))
             & _sizes_allow("o.s", "m.s", percent) & _sketches_near("o.s", "m.s"))
             .select(F.least("o.doc_id", "m.doc_id").alias("a"), F.greatest("o.doc_id", "m.doc_id").alias("b")).distinct())
    return links.unionByName(confirm(written(pairs, "crowd_pairs"), docs, shingle, percent))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are similar.

    ``docs`` needs doc_id and text; other columns are ignored.  Returns one row
    per input row: doc_id, n_shingles, component_id (the smallest doc_id that
    links reach) and kept (doc_id = component_id).  Words are compared with A-Z
    in lower case.  Null, empty and blank texts have no shingles and no links.
    Rows that share a doc_id share its links.  A null doc_id is linked with
    nothing: its component_id is null and it is kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = written(signatures(docs, shingle), "signatures")
    full = signed.where("n_shingles > 0 and doc_id is not null")

    sketch = F.struct("n_shingles", _most_bits(F.col("n_shingles"), percent).alias("most_bits"),
                      *[f"sketch_{i}" for i in range(SKETCH_WORDS)])
    classes = written(full.groupBy("set_hi", "set_lo").agg(
        F.min(F.struct("doc_id", sketch.alias("s"), "bands")).alias("r")).select("set_hi", "set_lo", "r.*"), "classes")
    copies = full.join(classes.select("set_hi", "set_lo", F.col("doc_id").alias("b")), ["set_hi", "set_lo"]) \
        .select(F.col("doc_id").alias("a"), "b").where("a <> b")

    keys = classes.select(F.posexplode("bands").alias("band", "key"), "doc_id")
    crowded = keys.groupBy("band", "key").count().where("count > 1").select("band", "key")
    members = written(keys.join(crowded, ["band", "key"]).join(classes.select("doc_id", "s"), "doc_id"), "members")
    links, bound, left = copies.limit(0), members.count(), None
    for number in count():
        placed, buckets = _open_buckets(members, links, number)
        work = buckets.agg(F.sum(F.expr("(n - n_main) * n"))).first()[0] or 0
        if left is not None and (work <= bound or work > left / 2):
            break
        left = work
        near = (placed.alias("m").join(buckets.alias("b"), ["band", "key"])
                .where((F.col("component") != F.col("main")) & _sizes_allow("m.s", "b.s", percent)
                       & _sketches_near("m.s", "b.s"))
                .select("m.doc_id", "b.leader", _differing_bits("m.s", "b.s").alias("bits")))
        nearest = near.groupBy("doc_id").agg(F.min(F.struct("bits", "leader"))["leader"].alias("leader"))
        pairs = nearest.select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b"))
        links = written(links.unionByName(confirm(written(pairs.distinct(), "nearest"), docs, shingle, percent)), "confirmed")

    earlier = F.slice("bands", F.lit(1), F.col("band")).alias("earlier")
    middles = _middles(placed, buckets)
    # Whatever is near enough to a text that is itself near the middle has at most twice the differing bits.
    close = _differing_bits("s", "c") <= 2 * F.greatest("s.most_bits", "c.most_bits")
    rest = written(placed.join(buckets.select("band", "key", "main"), ["band", "key"])
                   .join(classes.select("doc_id", "bands"), "doc_id").join(F.broadcast(middles), "main", "left")
                   .select(placed.columns + ["main", earlier, F.coalesce(close, F.lit(False)).alias("close")]), "rest")
    outside = rest.where("component <> main").alias("o")
    once = (F.col("m.component") == F.col("m.main")) | (F.col("o.doc_id") < F.col("m.doc_id"))
    across = (outside.join(rest.alias("m"), (F.col("o.band") == F.col("m.band")) & (F.col("o.key") == F.col("m.key"))
                           & (F.col("o.component") != F.col("m.component")) & once
                           & ~(F.col("o.close") & F.col("m.close")) & _sizes_allow("o.s", "m.s", percent)
                           & _sketches_near("o.s", "m.s") & ~F.arrays_overlap("o.earlier", "m.earlier"))
              .select(F.least("o.doc_id", "m.doc_id").alias("a"), F.greatest("o.doc_id", "m.doc_id").alias("b")))
    links = links.unionByName(confirm(written(across, "across"), docs, shingle, percent))
    if not middles.isEmpty():
        links = links.unionByName(_links_in_crowds(rest, middles, docs, shingle, percent))

    groups = written(connected_components(links.unionByName(copies)), "groups")
    return (signed.select("doc_id", "n_shingles").join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
