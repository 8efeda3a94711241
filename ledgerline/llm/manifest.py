"""Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are leaves.  Every group has a tree of its own over its leaves in order,
and a top tree joins the roots of all groups.  In a tree two neighbours are
hashed into their parent until one digest is left; a node without a neighbour
is hashed alone.

The trees are stored as node rows that link to a parent.  A link spans up to
``SPAN`` levels and holds the siblings on the way, so a tree of billions of
leaves is a few links high.  A recursive query climbs from every leaf to the
root: it follows the links, appends the siblings, and folds the digest that
the row shows now.  A row that was changed arrives at another root.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.ordering import with_positions
from ledgerline.session import checkpoint_root, scratch_folder

#: Tree levels that one link spans; the parent has up to 2**SPAN nodes below it.
SPAN = 10
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"


def row_digest(*fields: Column) -> Column:
    """The SHA-256 of a row (32 bytes): each field with its length in bytes, null as ``-``."""
    texts = [f.cast("string") for f in fields]
    return _digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def _digest(value: Column) -> Column:
    return F.unhex(F.sha2(value.cast("binary"), 256))


def _joined(left: Column, right: Column) -> Column:
    """The digest of two nodes: digests are hashed as lower-case hex text."""
    return _digest(F.lower(F.hex(F.concat(left, right))))


def _linked(nodes: DataFrame, level: int) -> DataFrame:
    """Link the nodes of a level (tree, place, digest, ...) to their parents ``SPAN`` levels up.

    Adds ``parent``, ``slot`` (the place below that parent), ``siblings`` (one
    for each level up, null where there is none), and on the first node below
    a parent ``parent_digest`` and ``top``, which says that the tree ends there.
    """
    own = [c for c in nodes.columns if c not in ("tree", "place")]
    members = F.sort_array(F.collect_list(F.struct("place", *own)))
    blocks = (nodes.groupBy("tree", F.shiftright("place", SPAN).alias("block")).agg(members.alias("members"))
              # Only the first block of a tree can be its last, and if it is full it spans all levels anyway.
              .withColumn("top", (F.col("block") == 0) & (F.size("members") < 1 << SPAN)))

    def up(below: Column) -> Column:
        pairs = F.transform(F.sequence(F.lit(0), F.shiftright(F.size(below) - 1, 1)),
                            lambda i: _joined(F.get(below, 2 * i), F.coalesce(F.get(below, 2 * i + 1), F.lit(b""))))
        return F.when(F.col("top") & (F.size(below) == 1), below).otherwise(pairs)

    levels = F.aggregate(F.sequence(F.lit(1), F.lit(SPAN)), F.array(F.col("members.digest")),
                         lambda known, _: F.concat(known, F.array(up(F.element_at(known, -1)))))
    halvings = F.when(F.size("members") == 1, 0).otherwise(F.length(F.bin(F.size("members") - 1)))
    height = F.when(F.col("top"), halvings).otherwise(SPAN)

    def linked(known: Column) -> Column:
        def link(member: Column, slot: Column) -> Column:
            others = F.transform(F.sequence(F.lit(0), F.lit(SPAN - 1)), lambda k: F.get(F.get(known, k), F.call_function("shiftright", slot, k).bitwiseXOR(F.lit(1))))
            return F.struct(slot.alias("slot"), *[member[c].alias(c) for c in ("place", *own)], F.slice(others, F.lit(1), height).alias("siblings"),
                            F.when(slot == 0, F.get(F.element_at(known, -1), F.lit(0))).alias("parent_digest"))

        return F.transform("members", link)

    # As the value of a lambda, the levels are computed once for a block and not once for each member.
    return (blocks.select("tree", "block", "top", F.inline(F.get(F.transform(F.array(levels), linked), F.lit(0))))
            .select("tree", "slot", "place", *own, "siblings", F.concat_ws("/", F.lit(level + 1), "block", "tree").alias("parent"),
                    F.when(F.col("slot") == 0, F.col("top")).alias("top"), "parent_digest"))


def _grown(leaves: DataFrame, folder: str) -> tuple[DataFrame, list[str]]:
    """Write the linked nodes of all trees level by level; returns the roots (tree, node, digest) and the folders."""
    spark, nodes, written = leaves.sparkSession, leaves, []
    while True:
        written.append(f"{folder}-{len(written)}")
        _linked(nodes, len(written) - 1).write.parquet(written[-1])
        firsts = spark.read.parquet(written[-1]).where("slot = 0")
        nodes = firsts.where("not top").select("tree", F.split("parent", "/")[1].cast("long").alias("place"), F.col("parent_digest").alias("digest"), F.col("parent").alias("node"))
        if nodes.isEmpty():
            break
    roots = spark.read.parquet(*written).where("top").select("tree", F.col("parent").alias("node"), F.col("parent_digest").alias("digest"))
    return roots, written


@dataclass
class Manifest:
    """A built manifest: its root digest (null without rows) and the folders of its node rows."""
    root: bytes | None
    root_node: str | None
    leaves: DataFrame
    nodes: DataFrame


def build_manifest(rows: DataFrame, group: str, order: str) -> Manifest:
    """Build the trees over ``rows``, which hold ``digest`` (from :func:`row_digest`) and any other columns.

    Groups stand in the order of their text, null first, and rows within a
    group by ``order``, null first.  Equal ones are ordered by digest, so
    repeated rows are leaves of their own and every build gives the same root.
    A group of any size is spread over many tasks.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    folder = scratch_folder(spark, "manifest")
    name = F.col(group).cast("string")
    # A dash sorts before the mark of a name, as null does before all names.
    keyed = rows.select(F.coalesce(F.concat(F.lit("="), name), F.lit("-")).alias("tree"), F.col(order).alias("order"), "digest",
                        (F.col("shown") if "shown" in rows.columns else F.lit(None).cast("binary")).alias("shown"), F.struct(*[c for c in rows.columns if c not in ("digest", "shown")]).alias("row"))
    placed = with_positions(keyed, ["order", "digest"], name="place", group_by=["tree"], start=0).select("tree", "place", "digest", "shown", "row")
    roots, below = _grown(placed, f"{folder}/group")
    tops = with_positions(roots.withColumn("subroot", F.col("digest")), ["tree"], name="place", start=0).withColumn("tree", F.lit("root"))
    root, above = _grown(tops, f"{folder}/top")
    found = root.first()
    upper = spark.read.option("mergeSchema", "true").parquet(*above, *below[1:]).select("node", "parent", "slot", "siblings", "subroot")
    return Manifest(found and bytes(found["digest"]), found and found["node"], spark.read.parquet(below[0]), upper)


#: The digest after all levels of a link, from the digest ``{0}`` below it.
_FOLD = """aggregate(transform({1}.siblings, (s, k) -> struct(s, shiftright({1}.slot, k) % 2 = 1 AS right)), {0}, (own, next) ->
    unhex(sha2(lower(hex(CASE WHEN next.s IS NULL THEN own WHEN next.right THEN concat(next.s, own) ELSE concat(own, next.s) END)), 256)))"""
_SIBLINGS = "aggregate(filter({0}.siblings, s -> s IS NOT NULL), {1}, (all, s) -> concat(all, s))"

CLIMB_SQL = f"""
WITH RECURSIVE climb AS (
  SELECT l.row, l.digest, l.parent AS at, {_FOLD.format("coalesce(l.shown, l.digest)", "l")} AS folded,
         {_SIBLINGS.format("l", "X''")} AS proof, CAST(NULL AS BINARY) AS subroot
  FROM {{leaves}} l
  UNION ALL
  SELECT c.row, c.digest, n.parent, {_FOLD.format("c.folded", "n")}, {_SIBLINGS.format("n", "c.proof")}, coalesce(c.subroot, n.subroot)
  FROM climb c JOIN {{nodes}} n ON c.at = n.node WHERE c.at != :top)
SELECT row.*, digest, subroot, proof, folded FROM climb WHERE at = :top
"""


def climb(manifest: Manifest) -> DataFrame:
    """Climb from every leaf to the root.

    Returns the columns of the rows that the manifest was built from, with
    ``subroot`` (the root of the row's group), ``proof`` (its siblings from
    the bottom up, 32 bytes each) and ``folded`` (the root that the row leads
    to).  A row leads up from ``shown``, the digest it has today, or from
    ``digest`` where that is null or no such column was given.
    """
    spark = manifest.leaves.sparkSession
    # The limit counts rows, not rounds: it would end a climb of many leaves.
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        return spark.sql(CLIMB_SQL, {"top": manifest.root_node}, leaves=manifest.leaves, nodes=manifest.nodes).checkpoint()
    finally:
        spark.conf.set(ROW_LIMIT, limit)
