"""Tree of shared conversation beginnings, rolled up band by band.

Conversations that begin with the same turns share nodes of one tree, so a
model that keeps its state at a node computes those turns once.  Each node is
known by a hash of the turns that lead to it.  To total a value over every
subtree, the tree is cut into bands of ``BAND`` levels: a node is added only to
its ancestors within its band, and what a band's lowest level has gathered is
then added to the band above.  Those lowest levels form a tree of their own, a
sixteenth as deep, which is totalled in the same way first.  So a node is copied
at most ``BAND`` times and the rounds grow with the logarithm of the depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlayer.llm.common import read_table
from airlayer.operators.lineage import cut_lineage

#: Levels of the tree that are totalled at a time.
BAND = 16
#: Conversations in a family share the beginning of its first member.
FAMILY = 5
#: Turn numbers, and conversation ids, are gathered in runs of a power of two.
TURN_BITS, ID_BITS = 8, 12
#: Parts that the children of one node are dealt into when they look up their parent.
PARTS = 64

ID = "struct<a:bigint,b:bigint>"


def root_id() -> Column:
    return F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))


def family_plan(conversations: DataFrame) -> DataFrame:
    """How each conversation takes part in its family, one row each.

    A conversation drops its first ``dropped`` turns and begins with ``taken``
    turns of its family's first member instead.  ``heirs`` lists who begins with
    this one's turns, and with how many.
    """
    heir = F.struct("conv_id", "dropped", "n_turns")
    first = F.col("conv_id") - F.col("conv_id") % FAMILY
    families = (
        conversations.groupBy("conv_id").agg(F.sum("n").alias("n_turns"))
        .withColumn("dropped", F.crc32(F.col("conv_id").cast("string")) % 9)
        .groupBy(first.alias("first"))
        .agg(F.collect_list(heir).alias("heirs"), F.max(F.when(F.col("conv_id") == first, F.col("n_turns"))).alias("most"))
    )
    return families.select("*", F.explode("heirs").alias("own")).select(
        "own.*",
        F.least("own.dropped", F.coalesce("most", F.lit(0))).alias("taken"),
        F.when(F.col("own.conv_id") == F.col("first"), F.col("heirs")).otherwise(F.array().cast("array<struct<conv_id:bigint,dropped:bigint,n_turns:bigint>>")).alias("heirs"),
    )


def shared_turns(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rebuilt conversations as (conv_id, step from 1, a, b, n_bytes), and how long each is.

    ``a`` and ``b`` hash the turn's role and text.  Turns are numbered within
    runs of turn numbers first, so that a very long conversation isn't sorted by
    one task.
    """
    run = F.coalesce(F.shiftright("turn", TURN_BITS), F.lit(-(1 << 62)))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("run", run)
    runs = turns.groupBy("conv_id", "run").agg(F.count("*").alias("n"))
    plan = family_plan(runs)
    before = Window.partitionBy("conv_id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select("conv_id", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")).join(
        plan.drop("n_turns"), "conv_id"
    )
    in_run = Window.partitionBy("conv_id", "run").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    numbered = turns.select(
        "conv_id", "run", F.row_number().over(in_run).alias("place"),
        F.xxhash64(F.lit(1), "role", "text").alias("a"), F.xxhash64(F.lit(2), "role", "text").alias("b"),
        F.octet_length("text").cast("long").alias("n_bytes"),
    )
    at = F.col("before") + F.col("place")
    kept = F.filter(
        F.array(F.struct("conv_id", (at + F.col("taken") - F.col("dropped")).alias("step"))), lambda _: at > F.col("dropped")
    )
    lent = F.transform(
        F.filter("heirs", lambda heir: at <= heir["dropped"]), lambda heir: F.struct(heir["conv_id"], at.alias("step"))
    )
    rebuilt = (
        numbered.join(starts, ["conv_id", "run"])
        .select(F.explode(F.concat(kept, lent)).alias("to"), "a", "b", "n_bytes")
        .select("to.*", "a", "b", "n_bytes")
    )
    length = F.col("taken") + F.greatest(F.col("n_turns") - F.col("dropped"), F.lit(0))
    return rebuilt, plan.select("conv_id", length.alias("length"))


def band_paths(turns: DataFrame) -> DataFrame:
    """For each conversation and band: (conv_id, band, path, sizes, last).

    ``path`` holds the node above the band and then the conversation's nodes in
    it, ``sizes`` the bytes of their texts.  A node's id combines the hashes of
    all turns up to it with their places.
    """
    turn = F.struct("step", F.xxhash64("step", "a").alias("a"), F.xxhash64("step", "b").alias("b"), "n_bytes")
    bands = (
        turns.groupBy("conv_id", F.floor((F.col("step") - 1) / BAND).alias("band"))
        .agg(
            F.sort_array(F.collect_list(turn)).alias("turns"),
            *(F.bit_xor(F.xxhash64("step", n)).alias(n) for n in "ab"),
        )
    )
    by_band = Window.partitionBy("conv_id").orderBy("band")
    above = by_band.rowsBetween(Window.unboundedPreceding, -1)
    start = F.struct(*(F.coalesce(F.bit_xor(n).over(above), F.lit(0)).cast("long").alias(n) for n in "ab"))
    placed = bands.select(
        "conv_id", "band", "turns", start.alias("start"), F.lead("band").over(by_band).isNull().alias("last")
    )
    path = F.aggregate(
        "turns", F.array("start"),
        lambda path, t: F.concat(
            path, F.array(F.struct(*(F.element_at(path, -1)[n].bitwiseXOR(t[n]).alias(n) for n in "ab")))
        ),
    )
    return placed.select("conv_id", "band", path.alias("path"), F.col("turns.n_bytes").alias("sizes"), "last")


def path_nodes(paths: DataFrame, *more: str) -> DataFrame:
    """Each node on ``paths`` but the first of each, as (id, step, above, ...).

    ``above`` lists the node's ancestors within its band, the parent last.
    """
    return paths.select("conv_id", "band", "path", *more, F.posexplode(F.slice("path", 2, BAND)).alias("at", "id")).select(
        "conv_id", "id", (F.col("band") * BAND + F.col("at") + 1).alias("step"),
        F.slice("path", 1, F.col("at") + 1).alias("above"), *(F.col(m)[F.col("at")].alias(m) for m in more),
    )


def coarser_paths(ends: DataFrame) -> DataFrame:
    """Paths over the lowest nodes of the bands: ``ends`` (conv_id, step, id) counts bands."""
    own, next_ = F.floor((F.col("step") - 1) / BAND), F.floor(F.col("step") / BAND)
    starts = ends.select("conv_id").distinct().select("conv_id", F.lit(0).cast("long").alias("step"), root_id().alias("id"))
    return (
        ends.unionByName(starts)
        .select("conv_id", "step", "id", F.explode(F.array_distinct(F.array(own, next_))).alias("band"))
        .where("band >= 0")
        .groupBy("conv_id", "band")
        .agg(F.sort_array(F.collect_list(F.struct("step", "id"))).alias("steps"))
        .select("conv_id", "band", F.col("steps.id").alias("path"))
    )


def subtree_totals(nodes: DataFrame, ends: DataFrame, deepest: int, values: list[str]) -> DataFrame:
    """Sum ``values`` over each node's subtree: (id, values).

    ``nodes`` (id, step, above, values) has a row for each node, and ``ends``
    (conv_id, step, id) the nodes at every ``BAND``-th step of each conversation.
    """
    sums = [F.sum(v).alias(v) for v in values]
    itself = F.array("id")
    if deepest <= BAND:
        return nodes.select(F.explode(F.concat("above", itself)).alias("id"), *values).groupBy("id").agg(*sums)
    lowest = F.col("step") % BAND == 0
    within = cut_lineage(
        nodes.select(F.explode(F.when(lowest, itself).otherwise(F.concat("above", itself))).alias("id"), *values)
        .groupBy("id").agg(*sums)
    )
    coarse = path_nodes(coarser_paths(ends.withColumn("step", F.floor(F.col("step") / BAND)))).groupBy("id").agg(
        F.first("step").alias("step"), F.first("above").alias("above")
    )
    top = nodes.where("step = 0").select("id", "step", "above")
    coarse = cut_lineage(coarse.unionByName(top).join(within, "id"))
    further = ends.where(F.col("step") % BAND**2 == 0).withColumn("step", F.floor(F.col("step") / BAND))
    complete = cut_lineage(subtree_totals(coarse, further, deepest // BAND, values))
    # The node above a band, first in ``above``, is complete already.
    handed_up = nodes.where(lowest).join(complete.withColumnsRenamed({v: f"all_{v}" for v in values}), "id").select(
        F.explode(F.slice("above", 2, BAND)).alias("id"), *(F.col(f"all_{v}").alias(v) for v in values)
    )
    others = within.join(complete, "id", "left_anti")
    return others.unionByName(handed_up).groupBy("id").agg(*sums).unionByName(complete)


def ends_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined conversation ids that end at each node.

    Ids are joined in short runs first; a node's runs then pass through the hash
    one after another, so no list is ever held whole.
    """
    runs = (
        ends.groupBy("id", F.shiftright("conv_id", ID_BITS).alias("run"))
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
        .select("id.a", "id.b", "run", "ids")
        .repartition("a", "b").sortWithinPartitions("a", "b", "run")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(n).to_pylist() for n in ("a", "b", "ids"))):
                if node == (a, b):
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (a, b), hashlib.sha256(ids.encode())
            yield rows(done)
        yield rows([(*node, state.hexdigest())] if node else [])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        columns = zip(*done) if done else [()] * 3
        types = (pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["a", "b", "ends_sha256"])

    return runs.mapInArrow(digest, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("id"), "ends_sha256")


def conversation_tree(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of the rebuilt ``conversations``.

    Rebuilding (``family_plan``) gives neighbouring conversations a common start.
    Turns are ordered by number (null first), then role and text; a null role or
    text counts as empty, and repeated rows are turns of their own.  Rows without
    a conv_id belong to no conversation.  An empty table has no tree and no rows.
    """
    turns, lengths = shared_turns(conversations)
    lengths = cut_lineage(lengths)
    paths = cut_lineage(band_paths(turns))
    deepest = lengths.agg(F.max("length")).first()[0] or 0
    top = lengths.groupBy(root_id().alias("id")).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
    ).select(
        "id", F.lit(0).cast("long").alias("step"), F.array().cast(f"array<{ID}>").alias("above"),
        F.lit(0).cast("long").alias("n_bytes"), "conv_id", "n_convs",
    )
    nodes = cut_lineage(
        path_nodes(paths, "sizes").withColumnRenamed("sizes", "n_bytes").groupBy("id").agg(
            F.first("step").alias("step"), F.first("above").alias("above"), F.first("n_bytes").alias("n_bytes"),
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        ).unionByName(top)
    )

    # One node may have a large share of all others as children, so they ask in parts.
    part = F.pmod("id.a", F.lit(PARTS))
    family = nodes.select("id", part.alias("part"), F.element_at(F.when(F.size("above") > 0, F.col("above")), -1).alias("parent"))
    asking = family.where("parent is not null").groupBy("parent", "part").agg(F.count("*").alias("n"))
    children = asking.groupBy(F.col("parent").alias("id")).agg(F.sum("n").alias("n_children"))
    answers = asking.join(nodes.select(F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent")
    parents = family.join(answers.drop("n"), ["parent", "part"]).select("id", "parent_conv_id")

    valued = cut_lineage(
        nodes.join(children, "id", "left").withColumns({
            "n_children": F.coalesce("n_children", F.lit(0)),
            "n_leaves": F.col("n_children").isNull().cast("long"),
            "saved_tokens": (F.col("n_convs") - 1) * F.col("n_bytes"),
        })
    )
    band_ends = paths.where(F.size("path") > BAND).select(
        "conv_id", ((F.col("band") + 1) * BAND).alias("step"), F.element_at("path", -1).alias("id")
    )
    sums = ["n_leaves", "saved_tokens"]
    totals = subtree_totals(valued.select("id", "step", "above", *sums), band_ends, deepest, sums)
    ends = paths.where("last").select("conv_id", F.element_at("path", -1).alias("id")).unionByName(
        lengths.where("length = 0").select("conv_id", root_id().alias("id"))
    )
    return (
        valued.drop(*sums).join(totals, "id").join(parents, "id", "left").join(ends_digests(ends), "id", "left")
        .select(
            "conv_id", F.col("step").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
            "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )


def shared_beginnings(spark: SparkSession, folder: str) -> DataFrame:
    """The tree over all conversations."""
    return conversation_tree(read_table(spark, folder, "conversations"))
