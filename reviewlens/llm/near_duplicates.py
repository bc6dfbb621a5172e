"""Near-duplicate documents by consistent weighted sampling over TF-IDF shingles.

1. Document frequencies of all shingles, in a fixed number of hash buckets.
   A group of copies counts once, so that its shared shingles keep their weight
   and two texts are as alike in a large group as they are alone.
2. Per text, improved consistent weighted samples of its TF-IDF weighted
   shingles, banded: texts that agree in a whole band are candidates.
3. Candidates are verified by the weighted Jaccard similarity of their texts.
4. Documents connected by verified links form a class.

Equal texts are reduced to one before step 3. Inside a bucket everybody is first
compared with one leader; all buckets of one leader form its family. Where that
leaves a family in several classes, everybody outside its largest class is
compared with all members, so no link between two classes is lost. A large
family is cut into blocks, and every two blocks that may hold such a link meet in
a task of their own. Texts travel only to partners whose sketches, four bits of
every sample, leave a similarity of 0.8 possible.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import cut_lineage, read_table
from reviewlens.session import materialize, settings

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# 12 bands of 4 samples: a pair at 0.8 is missed once in 550 times, one at 0.85 once in 7,000.
BANDS, ROWS = 12, 4
# All samples' lowest four bits in three numbers. A pair at 0.8 differs in 9 of 48
# samples on average, and in more than 20 once in 10,000 times.
SKETCH, MOST_UNLIKE = ("s0", "s1", "s2"), 20
SHINGLES_AT_ONCE = 2048
# Texts that a Python worker receives at once: a task holds this many, however many it reads.
TEXTS_AT_ONCE = 500
IDF_BUCKETS = 1 << 16
# A leader is compared with at most about this many members in one group of rows.
CHUNK = 500
# Members of a bucket find their leader in this many groups.
PARTS = 32
# Members of a family whose sketches, and bytes of text that, form one block; a shorter text counts as LEAST_BYTES.
RUN_MEMBERS, RUN_BYTES, LEAST_BYTES = 1 << 11, 1 << 22, 1 << 12
# Sketches that are compared at once with all others of a run.
SKETCHES_AT_ONCE = 256
# Shingles of a run that are compared at once.
COLUMNS = 4096
# Bits that tell which documents may be wanted: 8 MB, whatever the size of the corpus.
FILTER_BITS = 1 << 26
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of FACTOR and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(FACTOR), -1, 1 << 64))
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, f)]), dtype=np.uint64)
                 for f in (FACTOR, inverse))


def all_shingles(text: str | None) -> np.ndarray:
    """Hashes of the text's shingles in text order, repeats included.

    A shingle is five consecutive words; a shorter text is one shingle. The
    words' hashes come from one running polynomial sum over the text's bytes.
    """
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    word = np.concatenate([[False], (data != 32) & ((data < 9) | (data > 13)), [False]])
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    power, inverse = powers(1 << max(16, int(len(data)).bit_length()))
    total = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * power[:len(data)], dtype=np.uint64)])
    words = mix((total[ends] - total[starts]) * inverse[starts])
    width = min(SHINGLE_WORDS, len(words))
    windows = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        windows = windows * FACTOR + words[i:len(words) - width + 1 + i]
    return mix(windows)


def shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the text's shingles, sorted, and how often each occurs."""
    return np.unique(all_shingles(text), return_counts=True)


def bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(IDF_BUCKETS - 1)).astype(np.int64)


@lru_cache(maxsize=1)
def draws() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Quantiles of the Gamma(2, 1) distribution at 65,536 even steps, their inverses and logarithms."""
    steps = (np.arange(1 << 16) + 0.5) / (1 << 16)
    quantiles = np.empty(len(steps))
    # Every worker makes this table, so the fine grid behind it is never held as a whole.
    for start in range(0, 2_000_000, 20_000):
        x = np.arange(start, start + 20_001) * (40 / 2_000_000)
        below = 1 - np.exp(-x) * (1 + x)
        some = slice(*np.searchsorted(steps, below[[0, -1]]))
        quantiles[some] = np.interp(steps[some], below, x)
    return tuple(f.astype(np.float32) for f in (quantiles, 1 / quantiles, np.log(quantiles)))


def seeds() -> np.ndarray:
    """One odd factor per sample, in a column."""
    return mix(np.arange(1, BANDS * ROWS + 1).astype(np.uint64))[:, None] | np.uint64(1)


def band_keys(picks: np.ndarray) -> np.ndarray:
    """One key per band of ROWS samples."""
    keys = np.arange(1, BANDS + 1).astype(np.uint64)
    for i in range(ROWS):
        keys = mix(keys * FACTOR + picks[i::ROWS])
    return keys.view(np.int64)


def plain_bands(hashes: np.ndarray) -> np.ndarray:
    """Band keys of unweighted samples, which agree with the plain Jaccard similarity."""
    factors, least = seeds(), np.full(BANDS * ROWS, np.iinfo(np.uint64).max)
    for start in range(0, len(hashes), SHINGLES_AT_ONCE):
        least = np.minimum(least, (hashes[start:start + SHINGLES_AT_ONCE] * factors).min(axis=1))
    return band_keys(least)


def sample(hashes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One key per band and the sketch of BANDS * ROWS improved consistent weighted samples.

    Sample j picks the shingle with the least ln a = ln c - r (t - b + 1), where
    t = floor(ln weight / r + b) and r, c, b depend on the shingle and j only.
    Equal picks (shingle and t) happen with the weighted Jaccard similarity.
    All samples are drawn together, for a bounded number of shingles at a time.
    """
    gamma, inverse, log_gamma = draws()
    samples = BANDS * ROWS
    factors = seeds()
    logs = np.log(weights).astype(np.float32)
    least, picks = np.full(samples, np.inf, np.float32), np.zeros(samples, np.uint64)
    for start in range(0, len(hashes), SHINGLES_AT_ONCE):
        part = hashes[start:start + SHINGLES_AT_ONCE]
        # The three upper quarters of each product are three random numbers.
        bits = (part * factors).view(np.uint16).reshape(samples, len(part), 4)
        r = bits[:, :, 3]
        b = bits[:, :, 1] * np.float32(1 / 65536)
        t = np.floor(logs[start:start + SHINGLES_AT_ONCE] * inverse[r] + b)
        value = log_gamma[bits[:, :, 2]] - gamma[r] * (t - b + np.float32(1))
        best = value.argmin(axis=1)
        found = value[np.arange(samples), best]
        steps = t[np.arange(samples), best].astype(np.int64).view(np.uint64)
        picks = np.where(found < least, part[best] + steps * FACTOR, picks)
        least = np.minimum(found, least)
    low = (mix(picks) & np.uint64(15)).reshape(len(SKETCH), 16) << np.arange(0, 64, 4, dtype=np.uint64)
    return band_keys(picks), np.bitwise_or.reduce(low, axis=1).view(np.int64)


def samples_unlike(a: list[str], b: list[str]) -> Column:
    """In how many samples the sketches in columns ``a`` and ``b`` differ."""
    total = F.lit(0)
    for x, y in zip(a, b, strict=True):
        bits = F.col(x).bitwiseXOR(F.col(y))
        for shift in (1, 2):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        total = total + F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))
    return total


def possibly_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids``, and a few others.

    A join of the rest with ``ids`` then moves few texts in vain.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    found = (ids.select(slot.alias("slot")).groupBy(F.expr("slot div 64").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 AS int)))").alias("bits")).toArrow())
    words = np.zeros(FILTER_BITS // 64, np.int64)
    words[found["word"].to_numpy()] = found["bits"].to_numpy()
    bits = docs.sparkSession.sparkContext.broadcast(words)

    @F.arrow_udf("boolean")
    def is_set(slots: pa.Array) -> pa.Array:
        slots = slots.to_numpy(zero_copy_only=False)
        return pa.array((bits.value[slots >> 6] >> (slots & 63)) & 1 == 1)

    return docs.where(is_set(slot))


def later_copies(docs: DataFrame) -> DataFrame:
    """doc_id of the documents that share a band of plain samples with one of a lesser doc_id.

    The others stand for them in the document frequencies.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (all_shingles(text.as_py()) for text in batch.column(1))
            keys = [plain_bands(hashes) if len(hashes) else None for hashes in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.list_(pa.int64()))],
                                             names=["doc_id", "bands"])

    bands = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, bands array<long>")
    first = bands.select("doc_id", F.explode("bands").alias("band")).groupBy("band").agg(F.min("doc_id").alias("doc_id"))
    # Who is first in all of its bands appears once for each.
    chosen = first.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= BANDS)
    return docs.select("doc_id").distinct().join(chosen, "doc_id", "left_anti")


def shingle_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of each hash bucket, each group of copies counted once.

    65,536 buckets whatever the size of the corpus: shingles of more than one
    document in a few dozen stand out, rarer ones weigh about the same. All
    documents are counted where they lie, and later copies taken off again.
    Texts without words have no shingles and do not count.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(IDF_BUCKETS + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                hashes = all_shingles(text.as_py())
                if len(hashes):
                    counts[np.unique(bucket(hashes))] += 1
                    counts[IDF_BUCKETS] += 1
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": used.astype(np.int32), "n": counts[used]})

    counts = np.zeros(IDF_BUCKETS + 1)
    copies = materialize(later_copies(docs), "copies")
    copied = possibly_in(docs, copies).join(copies, "doc_id", "left_semi")
    every, again = (d.select("text").mapInArrow(run, "bucket int, n long") for d in (docs, copied))
    found = every.unionByName(again.select("bucket", (-F.col("n")).alias("n"))).groupBy("bucket").agg(F.sum("n")).toArrow()
    counts[found.column(0).to_numpy()] = found.column(1).to_numpy()
    # Shingles that only uncounted copies have are as rare as those of one document.
    return np.log((counts[-1] + 1) / (np.maximum(counts[:-1], 1) + 1)) + 1


def signatures(docs: DataFrame, idf) -> DataFrame:
    """doc_id, digest and bytes of the text, band keys (none for texts without words) and sketch."""
    nothing = np.empty(0, np.int64), np.zeros(len(SKETCH), np.int64)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sketches = [], []
            for text in batch.column(3):
                hashes, times = shingles(text.as_py())
                found = sample(hashes, times * idf.value[bucket(hashes)]) if len(hashes) else nothing
                keys.append(found[0])
                sketches.append(found[1])
            parts = np.array(sketches, np.int64).reshape(-1, len(SKETCH))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(keys, pa.list_(pa.int64())), *map(pa.array, parts.T.copy())],
                names=["doc_id", "digest", "size", "bands", *SKETCH])

    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.sha2(text, 256).alias("digest"), F.octet_length(text).cast("long"), "text").mapInArrow(
        run, "doc_id long, digest string, size long, bands array<long>, " + ", ".join(f"{s} long" for s in SKETCH))


def bucket_members(texts: DataFrame) -> DataFrame:
    """id, size, sketch, leader of each bucket and whether their sketches are alike.

    The leader is the member that shares buckets with most others: the text
    that a group's copies were edited from is like more of them than any copy.
    Buckets with one member are left out. A bucket's members are dealt to PARTS
    groups, each of which meets the leader apart from the others.
    """
    rows = texts.select(F.explode("bands").alias("bucket"), F.col("first_id").alias("id"), "size", *SKETCH).withColumn(
        "part", F.pmod(F.xxhash64("id"), F.lit(PARTS)))
    parts = rows.groupBy("bucket", "part").agg(F.count(F.lit(1)).alias("n"))
    sizes = parts.groupBy("bucket").agg(F.sum("n").alias("company")).where("company > 1")
    shared = materialize(rows.join(parts.select("bucket", "part").join(sizes, "bucket"), ["bucket", "part"]), "shared")
    company = shared.groupBy("id").agg((-F.sum("company")).alias("order"))
    first = shared.join(company, "id").groupBy("bucket", "part").agg(
        F.min(F.struct("order", "id", *SKETCH)).alias("first"))
    leaders = first.groupBy("bucket").agg(F.min("first").alias("leader"))
    led = first.select("bucket", "part").join(leaders, "bucket").select(
        "bucket", "part", F.col("leader.id").alias("leader"), *[F.col(f"leader.{s}").alias(f"leader_{s}") for s in SKETCH])
    return (shared.join(led, ["bucket", "part"])
            .select("id", "size", *SKETCH, "leader",
                    (samples_unlike(SKETCH, [f"leader_{s}" for s in SKETCH]) <= MOST_UNLIKE).alias("alike")))


def similar_pairs(pairs: DataFrame, docs: DataFrame, idf) -> DataFrame:
    """Those (a, b) of ``pairs`` whose texts are at least SIMILARITY alike.

    Each a meets its partners in groups of about CHUNK, so a document with very
    many partners is spread over many tasks. Texts are moved once to meet their
    pairs and once to their group.
    """
    sizes = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / CHUNK).alias("chunks"))
    grouped = pairs.join(sizes, "a").select("a", "b", F.pmod(F.xxhash64("b"), "chunks").alias("chunk"))
    wanted = (grouped.select("a", "chunk", F.col("b").alias("doc_id"))
              .unionByName(grouped.select("a", "chunk", F.col("a").alias("doc_id")).distinct()))
    texts = (wanted.join(possibly_in(docs.select("doc_id", "text"), wanted), "doc_id")
             .repartition("a", "chunk").sortWithinPartitions("a", "chunk", F.col("doc_id") != F.col("a"))
             .select("a", "doc_id", "text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader = None
        for batch in batches:
            links = []
            for a, b, text in zip(*batch.columns, strict=True):
                a, b = a.as_py(), b.as_py()
                hashes, times = shingles(text.as_py())
                weights = times * idf.value[bucket(hashes)]
                if a == b:
                    leader = hashes, weights
                    continue
                _, i, j = np.intersect1d(leader[0], hashes, assume_unique=True, return_indices=True)
                shared = np.minimum(leader[1][i], weights[j]).sum()
                if shared >= SIMILARITY * (leader[1].sum() + weights.sum() - shared):
                    links.append((a, b))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return texts.mapInArrow(run, "a long, b long")


def meeting_runs(rows: DataFrame, weight: str, most: int) -> DataFrame:
    """``rows`` of families that fall into several classes, once for every ``run`` that they take part in.

    Every two members of different classes meet in a run. One of them is outside
    the family's largest class: these others, in blocks of about ``most`` in
    ``weight``, meet all members in such blocks. Families of one block share runs.
    """
    rows = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS)))
    classes = rows.groupBy("leader", "class").agg(F.sum(weight).alias("weight"))
    sizes = materialize(
        classes.groupBy("leader").agg(F.sum("weight").alias("all"), F.max(F.struct("weight", "class")).alias("largest"))
        .where("all > largest.weight")
        .select("leader", "all", F.col("largest.class").alias("largest"), F.ceil(F.col("all") / most).alias("blocks"),
                F.ceil((F.col("all") - F.col("largest.weight")) / most).alias("other_blocks")), "families")
    shared_runs = math.ceil((sizes.where("blocks = 1").agg(F.sum("all")).first()[0] or 1) / most)
    # A large family's sizes are looked up in parts, like its leader.
    placed = rows.join(rows.select("leader", "part").distinct().join(sizes, "leader"), ["leader", "part"])
    own, zero = F.xxhash64("id"), F.lit(0).cast("long")
    as_member = F.transform(F.sequence(zero, F.col("other_blocks") - 1), lambda i: F.xxhash64(
        "leader", i, F.pmod(own, "blocks")))
    as_other = F.transform(F.sequence(zero, F.col("blocks") - 1), lambda i: F.xxhash64(
        "leader", F.pmod(own, "other_blocks"), i))
    runs = (F.when(F.col("blocks") == 1, F.array(F.pmod(F.xxhash64("leader"), F.lit(shared_runs))))
            .when(F.col("class") == F.col("largest"), as_member).otherwise(F.array_union(as_member, as_other)))
    return placed.select(F.explode(runs).alias("run"), *[c for c in rows.columns if c != "part"])


def families(table: pa.Table) -> Iterator[pa.Table]:
    """The rows of each leader in a run."""
    table = table.sort_by([("leader", "ascending"), ("id", "ascending")])
    starts = np.flatnonzero(np.diff(table["leader"].to_numpy(), prepend=-1 - table["leader"][0].as_py()))
    for start, end in zip(starts, [*starts[1:], len(table)], strict=True):
        yield table.slice(start, end - start)


def with_possible_partners(table: pa.Table) -> pa.Table:
    """The members of a run whose sketch is near enough to that of a family member of another class."""
    kept = []
    for family in families(table):
        words = [family[name].to_numpy().view(np.uint64) for name in SKETCH]
        classes, possible = family["class"].to_numpy(), []
        for start in range(0, len(family), SKETCHES_AT_ONCE):
            some = slice(start, start + SKETCHES_AT_ONCE)
            unlike = np.zeros((len(classes[some]), len(family)), np.uint8)
            for word in words:
                bits = word[some, None] ^ word
                bits |= bits >> np.uint64(1)
                bits |= bits >> np.uint64(2)
                unlike += np.bitwise_count(bits & np.uint64(0x1111111111111111))
            possible.append(((unlike <= MOST_UNLIKE) & (classes[some, None] != classes)).any(axis=1))
        kept.append(family.filter(pa.array(np.concatenate(possible))))
    return pa.concat_tables(kept).select(["leader", "id", "class", "size"])


def shared_weights(texts: list[str], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weight of the shingles that each two texts share, and of all in each text."""
    keys, weights = [], []
    for text in texts:
        hashes, times = shingles(text)
        # The second occurrence of a shingle is a shingle of its own, and so on.
        again = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        hashes = np.repeat(hashes, times)
        weights.append(idf[bucket(hashes)])
        keys.append(mix(hashes + again.astype(np.uint64) * FACTOR))
    rows = np.repeat(np.arange(len(texts)), [len(k) for k in keys])
    _, columns, counts = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    common = counts > 1
    place = np.cumsum(common) - 1
    chosen = common[columns]
    rows, columns, roots = rows[chosen], place[columns[chosen]], np.sqrt(np.concatenate(weights)[chosen])
    order = np.argsort(columns, kind="stable")
    rows, columns, roots = rows[order], columns[order], roots[order]
    shared = np.zeros((len(texts), len(texts)))
    for start in range(0, int(common.sum()), COLUMNS):
        part = slice(*np.searchsorted(columns, [start, start + COLUMNS]))
        block = np.zeros((len(texts), COLUMNS), np.float32)
        block[rows[part], columns[part] - start] = roots[part]
        shared += block @ block.T
    return shared, np.array([w.sum() for w in weights])


def links_between_classes(members: DataFrame, docs: DataFrame, idf) -> DataFrame:
    """(a, b) that connect the classes of each family as all similar pairs of its members do."""
    def run(table: pa.Table) -> pa.Table:
        links = []
        for family in families(table):
            ids = family["id"].to_numpy()
            shared, totals = shared_weights(family["text"].to_pylist(), idf.value)
            similar = shared >= SIMILARITY * (totals[:, None] + totals - shared)
            np.fill_diagonal(similar, True)
            # Everybody takes the first place in reach until nothing changes.
            before, first = None, np.arange(len(ids))
            while before is None or (first != before).any():
                before, first = first, np.where(similar, first, len(ids)).min(axis=1)
            links += [(a, b) for a, b in zip(ids[first], ids, strict=True) if a != b]
        return pa.table([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])

    rows = materialize(members.select("leader", "id", "class", F.greatest("size", F.lit(LEAST_BYTES)).alias("size"), *SKETCH)
                       .distinct(), "members")
    possible = materialize(
        meeting_runs(rows.withColumn("one", F.lit(1)), "one", RUN_MEMBERS).groupBy("run")
        .applyInArrow(with_possible_partners, "leader long, id long, class long, size long").distinct(), "possible")
    runs = meeting_runs(possible, "size", RUN_BYTES).select("run", "leader", "id")
    wanted = possibly_in(docs.select("doc_id", "text"), possible.select(F.col("id").alias("doc_id")))
    texts = runs.join(wanted.withColumnRenamed("doc_id", "id"), "id")
    return texts.groupBy("run").applyInArrow(run, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """(doc_id, class_id) of all linked documents; the class is named by its least id.

    Links are rewired to ever smaller ids, alternately from each document's
    larger and smaller neighbours, until every link leads to the least id of
    its component. The number of rounds grows with the logarithm of the
    longest chain, and links stay in the shared folder throughout.
    """
    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38)"))).first())

    edges = cut_lineage(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .where("u <> v").distinct())
    before, now = None, state(edges)
    while now != before:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where(
            "u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))).alias("e"))
        edges = cut_lineage(small.select("e.*").where("u <> v").distinct())
        before, now = now, state(edges)
    return edges.select(F.col("u").alias("doc_id"), F.col("v").alias("class_id"))


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id) of every document; the class is named by its least doc_id.

    Documents in one class are equal or connected by texts that are at least
    SIMILARITY alike. Null and empty texts equal each other. Rows that repeat a
    doc_id give one row; rows with a null doc_id are left out. An empty table
    gives no rows.
    """
    with settings(docs.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(TEXTS_AT_ONCE)}):
        return _duplicate_classes(docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL"))


def _duplicate_classes(docs: DataFrame) -> DataFrame:
    idf = docs.sparkSession.sparkContext.broadcast(shingle_weights(docs))
    signed = materialize(signatures(docs, idf), "signatures")
    texts = materialize(signed.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), *[F.first(c).alias(c) for c in ("size", "bands", *SKETCH)]), "texts")
    members = materialize(bucket_members(texts), "buckets")
    tested = materialize(members.where("id <> leader AND alike").select(
        F.col("leader").alias("a"), F.col("id").alias("b")).distinct(), "pairs")
    links = materialize(similar_pairs(tested, docs, idf), "links")
    joined = components(links).select(F.col("doc_id").alias("id"), "class_id")
    members = members.join(joined, "id", "left").withColumn("class", F.coalesce("class_id", "id"))
    links = links.unionByName(materialize(links_between_classes(members, docs, idf), "links"))
    classes = components(links)
    named = texts.join(classes, texts.first_id == classes.doc_id, "left").select(
        "digest", F.coalesce("class_id", "first_id").alias("class_id"))
    return signed.select("doc_id", "digest").join(named, "digest").groupBy("doc_id").agg(
        F.min("class_id").alias("class_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class, the one with the least doc_id; columns unchanged.

    Rows with a null doc_id cannot be told apart and all stay.
    """
    kept = duplicate_classes(docs).where("doc_id = class_id").select(F.col("doc_id").alias("_kept"))
    return (docs.join(kept, docs["doc_id"] == kept["_kept"], "left_semi").dropDuplicates(["doc_id"])
            .unionByName(docs.where("doc_id IS NULL")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return duplicate_classes(read_table(spark, folder, "documents"))
