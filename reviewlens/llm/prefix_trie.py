"""A trie of conversation beginnings, to see which turns many conversations share.

Conversations that begin alike share the computation of their common turns when
a model reads them. The trie has one node for every distinct beginning, and the
root for the empty one.

It is built as a burst trie. Every conversation lies in a container under the
trie node (head) that it passes through. At first each first turn is a head.
A container with too many turns bursts: its conversations move to containers
one turn below the point where they part. What is left are containers that fit
one task's memory. Each is sorted and swept once, which yields its whole
subtree. The few nodes above the heads are summed up from the containers.

Turns are known by digests from the first scan on; texts never move.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.common import word_count
from reviewlens.session import materialize

# A container with more turns than this bursts, unless it holds one conversation.
MOST_TURNS = 4096
# Conversation ids that are joined into one string before they meet the rest.
IDS_AT_ONCE = 4096
DIGEST_BYTES = 16
NOBODY = hashlib.sha256(b"").hexdigest()
PATHS = "conv_id long, keys array<binary>, words array<int>"
SEQUENCES = f"{PATHS}, n_convs long, ends_sha256 string"
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
SWEPT = f"{NODE}, above array<struct<key: binary, words: int>>"
# The same as Arrow schemas.
SEQUENCE_ROWS = pa.schema([("conv_id", pa.int64()), ("keys", pa.list_(pa.binary())), ("words", pa.list_(pa.int32())),
                           ("n_convs", pa.int64()), ("ends_sha256", pa.string())])
SWEPT_ROWS = pa.schema([
    *[(name, pa.int64()) for name in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                                      "saved_tokens")],
    ("ends_sha256", pa.string()), ("above", pa.list_(pa.struct([("key", pa.binary()), ("words", pa.int32())])))])


def paths(turns: DataFrame) -> DataFrame:
    """Per conversation: the key of its beginning after each turn, and each turn's words.

    A key is a digest of the key before it and the turn, so equal keys mean
    equal beginnings.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256))
    rows = turns.select(F.col("conv_id").cast("long"), F.struct(
        F.col("turn").isNotNull(), "turn", role, digest.alias("digest"),
        word_count(F.col("text")).cast("int").alias("words")).alias("said"))
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said")).select(
        "conv_id", "said.digest", "said.words")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = []
            for digests in batch.column(1).to_pylist():
                key, chain = b"", []
                for turn in digests:
                    key = hashlib.blake2b(key + turn, digest_size=DIGEST_BYTES).digest()
                    chain.append(key)
                keys.append(chain)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.list_(pa.binary())), batch.column(2)],
                                             names=["conv_id", "keys", "words"])

    return whole.mapInArrow(run, PATHS)


def sequences(convs: DataFrame) -> DataFrame:
    """Equal conversations as one row: least conv_id, their number and the digest of all their ids.

    The digest covers the ids in ascending order. Ids are first joined in blocks,
    so a conversation that very many share reaches its task as a few long rows.
    """
    last = F.coalesce(F.try_element_at("keys", F.lit(-1)), F.lit(b""))
    blocks = convs.groupBy(last.alias("last"), F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"), F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n"), F.first("keys").alias("keys"), F.first("words").alias("words"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            for last, ids, conv_id, n, keys, words in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if now is None or last != now[0]:
                    if now:
                        done.append(now)
                    now = [last, conv_id, keys, words, n, hashlib.sha256(ids.encode())]
                else:
                    now[4] += n
                    now[5].update(b"," + ids.encode())
            yield rows(done)
        if now:
            yield rows([now])

    def rows(done: list) -> pa.RecordBatch:
        return record_batch(SEQUENCE_ROWS, [(*row[1:5], row[5].hexdigest()) for row in done])

    return (blocks.repartition("last").sortWithinPartitions("last", "block")
            .select("last", "ids", "conv_id", "n", "keys", "words").mapInArrow(run, SEQUENCES))


def record_batch(schema: pa.Schema, rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)


def key_at(depth: Column) -> Column:
    """The key of the beginning with ``depth`` turns."""
    return F.try_element_at("keys", depth)


def burst(found: DataFrame, most_turns: int) -> list[DataFrame]:
    """All sequences with the depth of the head whose container they end up in.

    Every round bursts all containers with over ``most_turns`` turns at once. The
    first and the last of a container's sorted sequences agree exactly as far as
    all of them do, so one burst skips the turns that all share. A sequence that
    ends where its container bursts keeps that depth plus one: it has no head and
    belongs to the node above.
    """
    placed, rest = [], found.withColumn("depth", F.lit(1))
    while True:
        same = F.zip_with("low", "high", lambda a, b: a.eqNullSafe(b))
        sizes = (rest.where(F.size("keys") >= F.col("depth")).groupBy(key_at(F.col("depth")).alias("head")).agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.size("keys") - F.col("depth") + 1).alias("turns"),
            F.min("keys").alias("low"), F.max("keys").alias("high"))
            .where((F.col("n") > 1) & (F.col("turns") > most_turns))
            .select("head", F.array_position(same, False).cast("int").alias("parted")))
        marked = materialize(rest.withColumn("head", key_at(F.col("depth"))).join(sizes, "head", "left").drop("head"),
                             "containers")
        placed.append(marked.where("parted IS NULL").drop("parted"))
        rest = marked.where("parted IS NOT NULL").withColumn("depth", F.col("parted")).drop("parted")
        if rest.isEmpty():
            return placed


class Node:
    """A node whose subtree is still being read."""

    __slots__ = ("conv_id", "ends", "leaves", "n", "saved", "under", "words")

    def __init__(self, words: int) -> None:
        self.conv_id, self.n, self.leaves, self.saved, self.words = None, 0, 0, 0, words
        self.ends, self.under = NOBODY, []

    def add(self, conv_id: int, n: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n += n

    def close(self, depth: int) -> tuple:
        """The node's row, its parent's conv_id still missing, after adding up its children."""
        self.saved += (self.n - 1) * self.words
        self.leaves = self.leaves or 1
        return (self.conv_id, depth, None, self.n, len(self.under), self.leaves, self.saved, self.ends)


def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of all containers, whose sorted sequences follow each other.

    Rows are head depth, keys, words, conv_id, n_convs and ends_sha256. Only the
    nodes from the head to the current sequence are open. Nodes wait in their
    parent until its least conv_id is known. The head's own row carries the keys
    and words of all nodes above it.
    """
    line: list[Node] = []
    before: list[bytes] = []
    top, above = 1, []
    done: list[tuple] = []

    def close(down_to: int) -> None:
        while len(line) > down_to:
            node = line.pop()
            row = node.close(top + len(line))
            done.extend((*r[:2], node.conv_id, *r[3:], None) for r in node.under)
            if line:
                parent = line[-1]
                parent.add(node.conv_id, node.n)
                parent.leaves += node.leaves
                parent.saved += node.saved
                parent.under.append(row)
            else:
                done.append((*row, above))

    for batch in batches:
        for depth, keys, words, conv_id, n, ends in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            shared = 0
            if before and depth == top and before[depth - 1] == keys[depth - 1]:
                limit = min(len(before), len(keys))
                shared = next((i for i in range(depth, limit) if before[i] != keys[i]), limit) - depth + 1
            close(shared)
            if not shared:
                top, above = depth, [{"key": k, "words": w} for k, w in zip(keys[:depth - 1], words, strict=False)]
            line.extend(Node(w) for w in words[depth - 1 + shared:])
            line[-1].add(conv_id, n)
            line[-1].ends = ends
            before = keys
        yield record_batch(SWEPT_ROWS, done)
        done.clear()
    close(0)
    yield record_batch(SWEPT_ROWS, done)


def upper_nodes(tops: DataFrame) -> DataFrame:
    """The nodes above all heads, with their key and their parent's.

    ``tops`` holds the head of every container and the sequences without one.
    Each adds its totals to all nodes above it, combined before the shuffle.
    """
    root = F.array(F.struct(F.lit(b"").alias("key"), F.lit(0).alias("words")))
    lines = tops.withColumn("above", F.concat(root, F.col("above")))
    climbed = lines.select("*", F.posexplode("above").alias("at", "node"))
    # A sequence that ends in a node names the node's own conversations.
    ends = F.when(F.col("depth").isNull() & (F.col("at") == F.size("above") - 1), F.col("ends_sha256"))
    nodes = materialize(climbed.groupBy("node.key").agg(
        F.max("at").cast("long").alias("depth"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_below"), F.max(ends).alias("ends"),
        F.max("node.words").alias("words"), F.first(F.slice("above", F.lit(1), F.col("at") + 1)).alias("line")), "upper")
    saved = nodes.select(F.explode("line.key").alias("key"), ((F.col("n_convs") - 1) * F.col("words")).alias("own"))
    saved = saved.groupBy("key").agg(F.sum("own").alias("saved_here"))
    above = F.try_element_at("line", F.lit(-2))["key"]
    children = (lines.where("depth IS NOT NULL").select(F.element_at("above", -1)["key"].alias("key"))
                .unionByName(nodes.select(above.alias("key"))).groupBy("key").agg(F.count(F.lit(1)).alias("n_children")))
    return materialize(nodes.join(saved, "key").join(children, "key", "left").select(
        "key", above.alias("parent"), "conv_id", "depth", "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
        (F.col("saved_below") + F.col("saved_here")).alias("saved_tokens"),
        F.coalesce("ends", F.lit(NOBODY)).alias("ends_sha256")), "upper")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most_turns: int = MOST_TURNS) -> DataFrame:
    """One row per node: what the conversations with one beginning have in common.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name
    further conv_ids, which have no turns. Turns are ordered by turn, nulls
    first; equal ones by role, then by a digest. Null roles and texts count as
    empty. A null conv_id is left out. Without any conversation there is no row.
    A conversation's digests (some 30 bytes a turn) meet in one row.

    Returns conv_id (least one with this beginning), depth (its turns),
    parent_conv_id (null for the root), n_convs, n_children, n_leaves (childless
    nodes below or here), saved_tokens (words that need not be read again, below
    and here) and ends_sha256 (of the ascending ids of conversations that end here).
    """
    convs = paths(turns.where("conv_id IS NOT NULL"))
    if conversations is not None:
        silent = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct().join(
            turns.select(F.col("conv_id").cast("long")), "conv_id", "left_anti")
        convs = convs.unionByName(silent.select("conv_id", F.expr("CAST(array() AS array<binary>)").alias("keys"),
                                                F.expr("CAST(array() AS array<int>)").alias("words")))
    placed = burst(materialize(sequences(convs), "sequences"), most_turns)
    found = placed[0]
    for part in placed[1:]:
        found = found.unionByName(part)
    headed = F.size("keys") >= F.col("depth")
    head = key_at(F.col("depth"))
    swept = materialize(
        found.where(headed).repartition(head).sortWithinPartitions("keys")
        .select("depth", "keys", "words", "conv_id", "n_convs", "ends_sha256").mapInArrow(sweep, SWEPT), "swept")
    tops = swept.where("above IS NOT NULL")
    ended = found.where(~headed).select(
        "conv_id", F.lit(None).cast("long").alias("depth"), "n_convs", F.lit(0).alias("n_leaves"),
        F.lit(0).alias("saved_tokens"), "ends_sha256", F.arrays_zip(F.col("keys").alias("key"), "words").alias("above"))
    upper = upper_nodes(tops.select(*ended.columns).unionByName(ended))
    columns = [field.split()[0] for field in NODE.split(", ")]
    children = tops.withColumn("parent", F.coalesce(F.try_element_at("above", F.lit(-1))["key"], F.lit(b""))).drop(
        "parent_conv_id", "above").unionByName(upper.drop("key"))
    # Very many heads may share one parent: each parent meets them in as many parts as there are partitions.
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parents = upper.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
                           F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    linked = children.withColumn("part", F.pmod(F.xxhash64("conv_id", "depth"), F.lit(parts)).cast("int")).join(
        parents, ["parent", "part"], "left")
    return swept.where("above IS NULL").select(*columns).unionByName(linked.select(*columns))
