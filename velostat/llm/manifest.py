"""A Merkle manifest of a table: one digest for the whole, and a proof for every row.

Rows are leaves. In each group they stand in the order of their keys, and every
run of consecutive nodes becomes the digest of its members, level by level, until
one node is left for the group. The groups' nodes become the root in the same way.
Whoever knows the root can check a single row with the digests beside its path,
without the rest of the table.

A level is a slot pivot: conditional aggregates spread a run's members into one
column per slot, and the columns put together are hashed. A member's siblings are
the same columns without its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velostat.plans.io import write_and_read
from velostat.session import new_run_dir

PROOF = "array<struct<before:string,after:string>>"


def _stored(df: DataFrame) -> DataFrame:
    return write_and_read(df.sparkSession, df, new_run_dir(df.sparkSession, "manifest"))


def digest(text: Column) -> Column:
    """SHA-256 of a string's UTF-8 bytes in lower-case hex."""
    return F.sha2(text.cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """A leaf: the digest of the values, each with its length in bytes before it, or "-" for a NULL.

    The lengths keep rows apart whose values only differ in where one ends.
    """
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return digest(F.concat(*parts))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its siblings lead to; the table's own root if nothing was changed."""
    return F.aggregate(proof, leaf, lambda node, beside: digest(F.concat(beside["before"], node, beside["after"])))


def _in_order(nodes: DataFrame, order: list[str]) -> DataFrame:
    """nodes with tree, a number that ascends with group, at, the place among the group's nodes from 0, and of, their count.

    The rows are dealt by ranges of group and order, so a group may span many
    tasks. Each task numbers its own rows, and a small table of the stretches
    that groups have in tasks gives what comes before them.
    """
    by = [F.col(c).asc_nulls_first() for c in ["group", *order]]
    # The number has that of the task in its upper bits and that of the row in the task below.
    ranged = nodes.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("id", F.monotonically_increasing_id())
    ranged = _stored(ranged.withColumn("task", F.shiftright("id", 33)))
    whole = Window.partitionBy("group")
    earlier = whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    stretches = ranged.groupBy("group", "task").agg(F.min("id").alias("first"), F.count("*").alias("rows"))
    stretches = _stored(
        stretches.select(
            F.col("group").alias("in_group"),
            F.col("task").alias("in_task"),
            F.min("first").over(whole).alias("tree"),
            F.sum("rows").over(whole).alias("of"),
            (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        )
    )
    joined = ranged.join(stretches, F.col("group").eqNullSafe(F.col("in_group")) & (F.col("task") == F.col("in_task")))
    return joined.select(*nodes.columns, "tree", (F.col("id") + F.col("shift")).alias("at"), "of")


def _levels(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """The runs of each level, lowest first, and tree and digest of the last node of every tree.

    A run has its members in one column per slot. A node that is alone in its
    tree already is handed up as it is.
    """
    nodes = nodes.select("tree", "at", "of", "digest")
    most, levels = nodes.agg(F.max("of")).first()[0] or 0, []
    slots = [f"slot_{k}" for k in range(fanout)]
    while most > 1:
        members = [F.max(F.when(F.col("at") % fanout == k, F.col("digest"))).alias(name) for k, name in enumerate(slots)]
        runs = _stored(nodes.groupBy("tree", F.floor(F.col("at") / fanout).alias("run"), "of").agg(*members))
        levels.append(runs)
        joined = F.when(F.col("of") == 1, F.col("slot_0")).otherwise(digest(F.concat_ws("", *slots)))
        nodes = runs.select("tree", F.col("run").alias("at"), F.ceil(F.col("of") / fanout).alias("of"), joined.alias("digest"))
        most = -(-most // fanout)
    return levels, nodes.select("tree", "digest")


def _with_proofs(nodes: DataFrame, levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """nodes with the columns of tops, which has the proof of each tree's last node, each proof begun at the node itself."""
    if not levels:
        return nodes.join(tops, "tree")
    more = [c for c in tops.columns if c not in ("tree", "proof")]
    slots = [F.coalesce(F.col(f"slot_{k}"), F.lit("")) for k in range(fanout)]

    def proof(k: int) -> Column:
        """That of the member in slot k: its siblings, then the run's own proof."""
        beside = F.struct(F.concat(F.lit(""), *slots[:k]).alias("before"), F.concat(F.lit(""), *slots[k + 1 :]).alias("after"))
        return F.when(F.col("of") == 1, F.col("proof")).otherwise(F.concat(F.array(beside), F.col("proof")))

    above = tops.withColumn("run", F.lit(0).cast("bigint"))
    for runs in reversed(levels[1:]):
        members = [F.when(F.col(f"slot_{k}").isNotNull(), F.struct((F.col("run") * fanout + k).alias("run"), proof(k).alias("proof"))) for k in range(fanout)]
        member = runs.join(above, ["tree", "run"]).select("tree", *more, F.explode(F.array_compact(F.array(*members))).alias("member"))
        above = member.select("tree", *more, "member.*")
    # Proofs are long, so the lowest level's are put together only beside their nodes.
    runs = levels[0].drop("of").join(above, ["tree", "run"])
    own = F.coalesce(*(F.when(F.col("at") % fanout == k, proof(k)) for k in range(fanout)))
    placed = nodes.withColumn("run", F.floor(F.col("at") / fanout)).join(runs, ["tree", "run"])
    return placed.select(*nodes.columns, *more, own.alias("proof"))


def prove_rows(df: DataFrame, leaf: str = "leaf", key: str = "doc_id", group: str = "lang", fanout: int = 8) -> DataFrame:
    """df with subroot, its group's node, root, the table's, and proof, the siblings on the way from the row to the root.

    leaf names the column of the rows' digests (see row_digest). Leaves stand in
    the order of their keys, NULL first and equal keys by leaf, and groups in
    that of their values, NULL being a group of its own that comes first. The
    last run of a level may be shorter than fanout. proof has an entry for each
    level, with the siblings before and after the node joined to one string
    each; folded works the root out from it. Every row of df stays, repeated
    rows too. Columns of df called subroot, root or proof are replaced. An empty
    df has no root and gives no rows.
    """
    others = [F.col(c) for c in df.columns if c.lower() not in ("subroot", "root", "proof")]
    rows = df.select(F.struct(*others).alias("row"), F.col(group).alias("group"), F.col(key).alias("key"), F.col(leaf).alias("digest"))
    # Stored, as dealing by ranges reads the rows twice.
    leaves = _in_order(_stored(rows), ["key", "digest"])
    levels, tops = _levels(leaves, fanout)
    groups = tops.select(F.lit(0).alias("group"), F.col("tree").alias("of_group"), "digest")
    groups = _in_order(groups, ["of_group"])
    upper, roots = _levels(groups, fanout)
    roots = roots.select("tree", F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof"))
    groups = _with_proofs(groups, upper, roots, fanout)
    tops = groups.select(F.col("of_group").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    return _with_proofs(leaves, levels, tops, fanout).select("row.*", "subroot", "root", "proof")
