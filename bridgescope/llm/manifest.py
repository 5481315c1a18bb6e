"""A Merkle manifest of a table: one digest for all rows, and for each row the proof that it is in it.

Rows of a group are the leaves of a tree in which up to ``WIDTH`` consecutive nodes become the digest
of their digests; the groups' roots are the leaves of one more tree.  A level is built by an equijoin of
the nodes with the computed indices of their siblings: the first node of a run asks for those at the
next slots and becomes the parent.  No task holds more than one run at a time, whatever a group's size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bridgescope.llm.sharding import number_rows
from bridgescope.llm.tables import keep

WIDTH = 8
PATH = "array<struct<left:string,right:string>>"


def digest_of(*columns: Column) -> Column:
    """SHA-256, as lowercase hex, of the values: ``-`` for null, else the byte count, ``:`` and the value."""
    parts = []
    for column in columns:
        text = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def fold(path: Column, digest: Column) -> Column:
    """The root that follows from a leaf's digest and its siblings, from the lowest level up."""
    return F.aggregate(path, digest, lambda below, level: F.sha2(
        F.concat(level["left"], below, level["right"]), 256))


def proof_text(path: Column) -> Column:
    """The digests of all siblings in order, as one text."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), "")


@dataclass
class Tree:
    """``levels[k]`` holds the runs of level k: their group, parent's index and children's digests."""

    levels: list[DataFrame]
    roots: DataFrame  # group, digest


def _parents(nodes: DataFrame) -> DataFrame:
    """One row per run of siblings in the groups that still have several nodes."""
    open_ = nodes.filter("width > 1")
    asked = open_.filter(F.col("index") % WIDTH == 0).select("group", "width", F.col("index").alias("_first"), F.explode(
        F.sequence("index", F.least(F.col("index") + (WIDTH - 1), F.col("width") - 1))).alias("index"))
    runs = asked.join(open_.select("group", "index", "digest"), ["group", "index"]).groupBy(
        "group", "width", "_first").agg(F.array_sort(F.collect_list(F.struct("index", "digest"))).alias("_run"))
    children = F.transform("_run", lambda node: node["digest"])
    return runs.select("group", (F.col("_first") / WIDTH).cast("long").alias("index"),
                       F.ceil(F.col("width") / WIDTH).alias("width"), children.alias("children"),
                       F.sha2(F.array_join(children, ""), 256).alias("digest"))


def build_tree(leaves: DataFrame) -> Tree:
    """Build the trees of all groups from (group, index, width, digest).

    Indices count from 0 without gaps, and width is the number of leaves of the group.  A group with
    one leaf has that leaf as its root.
    """
    levels, nodes = [], leaves.select("group", "index", "width", "digest")
    roots = nodes.filter("width = 1").select("group", "digest")
    widest = leaves.agg(F.max("width")).first()[0] or 0
    while widest > 1:
        level = keep(_parents(nodes))
        levels.append(level)
        nodes = level.drop("children")
        roots = roots.unionByName(nodes.filter("width = 1").select("group", "digest"))
        widest = -(-widest // WIDTH)
    return Tree(levels, roots)


def sibling_paths(leaves: DataFrame, tree: Tree, above: DataFrame) -> DataFrame:
    """Add to the leaves the root of their group and ``path``, their siblings at each level.

    ``above`` has a row per group: its root and the path from there on.  Paths go down from parents to
    children, so each level is read once.
    """
    paths = None
    for level in [*reversed(tree.levels), leaves]:
        tops = level.filter("width = 1").join(above, "group").select(*level.columns, "root", "path")
        if paths is None:
            paths = tops
            continue
        parents = paths.select("group", F.col("index").alias("_parent"), F.col("children").alias("_run"),
                               "root", F.col("path").alias("_upper"))
        slot = (F.col("index") % WIDTH).cast("int")
        step = F.struct(F.array_join(F.slice("_run", F.lit(1), slot), "").alias("left"),
                        F.array_join(F.slice("_run", slot + 2, F.lit(WIDTH)), "").alias("right"))
        below = level.filter("width > 1").withColumn("_parent", F.floor(F.col("index") / WIDTH)).join(
            parents, ["group", "_parent"])
        paths = tops.unionByName(below.select(*level.columns, "root",
                                              F.concat(F.array(step), "_upper").alias("path")))
    return paths


def prove_documents(docs: DataFrame, tampered_text: Column, id_col: str = "doc_id", text_col: str = "text",
                    group_col: str = "lang", columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"),
                    ) -> DataFrame:
    """Per row: its leaf, the roots of its group and of the table, its proof, and whether a copy passes.

    The copy is the row with ``tampered_text`` for its text; ``folded_root`` is what its digest and the
    original siblings give.  Leaves of a group ascend by id; rows with a null id come first, and rows
    with equal ids follow their digests, so equal rows have a place each.  Groups ascend by name, the
    null one first.  Columns that are not named are ignored; an empty table gives an empty result.
    """
    def digest(text: Column) -> Column:
        return digest_of(*[text if c == text_col else F.col(c) for c in columns])

    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    rows = docs.select(F.col(id_col), group.alias("group"), digest(F.col(text_col)).alias("digest"),
                       digest(tampered_text).alias("copy"))
    numbered = number_rows(rows, "group", [id_col, "digest", "copy"], "index")
    # A row per group, fewer than number_rows has sent to all tasks already.
    widths = F.broadcast(numbered.groupBy("group").agg(F.count("*").alias("width")))
    leaves = keep(numbered.join(widths, "group"))
    trees = build_tree(leaves)

    tops = number_rows(trees.roots.withColumn("_all", F.lit(0)), "_all", ["group"], "index")
    tops = keep(tops.select(F.col("group").alias("name"), F.lit("").alias("group"), "index",
                            F.lit(tops.count()).alias("width"), "digest"))
    crown = build_tree(tops)
    top = crown.roots.select("group", F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
    above = keep(sibling_paths(tops, crown, top).select(
        F.col("name").alias("group"), F.col("digest").alias("root"), "path"))
    whole = F.lit(next((r["digest"] for r in crown.roots.collect()), None)).cast("string")

    return sibling_paths(leaves, trees, above).select(
        id_col, F.col("digest").alias("leaf"), F.col("root").alias("subroot"), whole.alias("root"),
        F.sha2(proof_text(F.col("path")), 256).alias("proof_sha256"),
        fold(F.col("path"), F.col("copy")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
