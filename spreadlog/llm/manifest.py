"""A Merkle tree over a table: one digest that vouches for every record.

Each record's digest is a leaf.  The leaves of a source, in order of their
ids, are hashed together in runs of ``FAN``, and these hashes again, until one
is left; the sources' hashes go on in the same way up to the root.  Whoever
holds the root can check a single record against it with the digests beside
its way up, without the rest of the table.

All levels are stored as rows that name their parent.  Records are checked by
a recursive query that climbs from each leaf to the root.  Leaves of one run
meet the same digests above it, so a run climbs as one row with a folded
digest for each of its leaves.  On the lower levels no parent has many runs
below it, and the join is shuffled; the few nodes of the upper levels, which
a large source's leaves all pass, are sent to every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadlog.llm.tables import cut, light

#: Nodes that are hashed together.
FAN = 16
#: Nodes of the upper levels that are sent to every task at most, about 1 KB each.
UPPER = 8_000
#: Hexadecimal digits of a digest.
DIGEST = 64

# One step up: the digests beside the folded one are those of the parent's other children.
_CLIMB = """
WITH RECURSIVE climb MAX RECURSION LEVEL 200 AS (
    SELECT run, parent, step, slot, folded, above, subroot FROM {start}
    UNION ALL
    SELECT c.run, n.parent, n.parent_step, n.slot,
        transform(c.folded, d -> sha2(concat(left(n.children, {digest} * c.slot), d, substr(n.children, {digest} * (c.slot + 1) + 1)), 256)),
        concat(c.above, left(n.children, {digest} * c.slot), substr(n.children, {digest} * (c.slot + 1) + 1)),
        coalesce(c.subroot, n.subroot)
    FROM climb c JOIN {nodes} n ON c.parent = n.node
)
SELECT * FROM climb WHERE parent IS NULL OR step >= {stop} LIMIT ALL
"""


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record: each value as its length in bytes, a colon and its text, or - for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Adds place (from 0, in the ``order`` of the columns) and size (rows), both per ``tree``.

    Rows are dealt out by range, so a large tree has many parts; they are
    numbered within their part, and only the parts' sizes are summed up.
    """
    dealt = cut(rows.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()), name)
    parts = Window.partitionBy("tree")
    before = parts.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("rows")).select(
        "tree", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("base"), F.sum("rows").over(parts).alias("size")
    )
    own = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    return dealt.withColumn("own", own).join(light(cut(sizes, "part-sizes"), 5), ["tree", "part"]).withColumn(
        "place", F.col("base") + F.col("own")
    ).drop("part", "base", "own")


def _up(rows: DataFrame, children: Column) -> DataFrame:
    """The parents of ``rows`` (tree, source, place, size, ...); ``children`` is a struct that starts with the place."""
    run = F.floor(F.col("place") / FAN).alias("run")
    return rows.groupBy("tree", run).agg(
        F.min("source").alias("source"), F.ceil(F.min("size") / FAN).alias("size"), F.min("size").alias("below"),
        F.sort_array(F.collect_list(children)).alias("nodes"),
    ).withColumnRenamed("run", "place")


def _levels(rows: DataFrame, step: int) -> list[DataFrame]:
    """All levels above ``rows`` (tree, source, place, size, digest), each written; the first has number ``step``."""
    found, widest = [], rows.agg(F.max("size")).first()[0] or 0
    while widest > 1:
        above = _up(rows.filter("size > 1"), F.struct("place", "digest")).select(
            "tree", "source", "place", "size", F.array_join("nodes.digest", "").alias("children")
        )
        rows = cut(above.withColumn("digest", F.sha2("children", 256)).withColumn("step", F.lit(step)), "tree-level")
        found.append(rows)
        widest, step = -(-widest // FAN), step + 1
    return found


def _node(tree: Column, step: Column, place: Column) -> Column:
    return F.concat_ws("/", tree, step, place)


def _linked(rows: DataFrame, tops: DataFrame, top_step: int) -> DataFrame:
    """Adds node, parent, parent_step, slot, and the digest as ``subroot`` to a source's last node.

    ``tops`` (top, top_place, top_size) says where the last node of each tree goes on.
    """
    inner = rows.filter("size > 1").select(
        "*", F.floor(F.col("place") / FAN).alias("up"), F.col("tree").alias("up_tree"),
        (F.col("step") + 1).alias("parent_step"), (F.col("place") % FAN).alias("slot"), F.lit(None).cast("string").alias("subroot"),
    )
    more = F.col("top_size") > 1
    last = rows.filter("size = 1").join(tops, F.col("tree") == F.col("top"), "left").select(
        *rows.columns, F.when(more, F.floor(F.col("top_place") / FAN)).alias("up"), F.lit("").alias("up_tree"),
        F.when(more, F.lit(top_step)).alias("parent_step"), (F.coalesce("top_place", F.lit(0)) % FAN).alias("slot"),
        F.when(F.col("tree") != "", F.col("digest")).alias("subroot"),
    )
    linked = inner.unionByName(last).withColumn("node", _node(F.col("tree"), F.col("step"), F.col("place")))
    parent = F.when(F.col("up").isNotNull(), _node(F.col("up_tree"), F.col("parent_step"), F.col("up")))
    return linked.withColumn("parent", parent).drop("up", "up_tree")


def _climb(start: DataFrame, nodes: DataFrame, stop: int) -> DataFrame:
    """Climbs until the next parent's step is ``stop`` or there is none."""
    return start.sparkSession.sql(_CLIMB, start=start, nodes=nodes, stop=stop, digest=DIGEST)


def check_records(records: DataFrame, upper: int = UPPER) -> DataFrame:
    """Checks each received record against the root of all original ones.

    ``records`` has doc_id, source, leaf (the original's digest) and received
    (the digest of what came in).  Returns a row for each: doc_id, leaf,
    subroot (its source's digest), root, proof (digests beside its way up,
    joined from the leaf to the root, each run from left to right),
    folded_root (the root that ``received`` leads to) and verified.

    A null source is a source of its own, the first one.  Null ids come first;
    records with the same id are ordered by digest.  A table of one record has
    that record's digest as its root, and an empty proof.  At most ``upper``
    nodes are sent to every task.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("-"))
    leaves = _numbered(records.select(tree.alias("tree"), "source", "doc_id", "leaf", "received"), ["doc_id", "leaf", "received"], "leaves")
    runs = _up(leaves, F.struct("place", "doc_id", "leaf", "received")).withColumn("step", F.lit(1))
    joined = F.array_join("nodes.leaf", "")
    runs = cut(runs.withColumn("digest", F.when(F.col("below") == 1, joined).otherwise(F.sha2(joined, 256))), "runs")

    levels = _levels(runs, 2)
    subroots = [r.filter("size = 1").select("source", "tree", "digest") for r in [runs, *levels]]
    for other in subroots[1:]:
        subroots[0] = subroots[0].union(other)
    top_step = len(levels) + 2
    tops = subroots[0].select(F.lit("").alias("tree"), "source", F.col("tree").alias("top"), "digest")
    tops = cut(_numbered(tops, ["source"], "subroots"), "numbered-subroots")
    upper_levels = _levels(tops, top_step)
    root = (upper_levels[-1] if upper_levels else tops).select("digest").first()

    # Links between levels; the upper ones are those that fit into ``upper`` nodes together.
    ends = light(tops.select("top", F.col("place").alias("top_place"), F.col("size").alias("top_size")), 4)
    stop, room = top_step + len(upper_levels), upper
    low, high = [], []
    for step, level in reversed(list(enumerate([*levels, *upper_levels], 2))):
        room -= level.count()
        linked = _linked(level, ends, top_step).select("node", "parent", "parent_step", "slot", "children", "subroot")
        if room >= 0:
            stop = step
        (high if room >= 0 else low).append(linked)

    whole = lambda i: F.concat(F.substring(joined, 1, i * DIGEST), F.get("nodes.received", i), F.substring(joined, (i + 1) * DIGEST + 1, FAN * DIGEST))
    folded = F.transform("nodes", lambda _, i: F.when(F.col("below") == 1, F.get("nodes.received", i)).otherwise(F.sha2(whole(i), 256)))
    climbed = _linked(runs, ends, top_step).select(
        F.col("node").alias("run"), "parent", F.col("parent_step").alias("step"), "slot", folded.alias("folded"),
        F.lit("").alias("above"), "subroot",
    )
    for group, to, mark in ((low, stop, lambda t: t), (high, top_step + len(upper_levels), F.broadcast)):
        if group:
            nodes = group[0]
            for other in group[1:]:
                nodes = nodes.union(other)
            climbed = _climb(climbed, mark(nodes), to)

    run = _node(F.col("tree"), F.col("step"), F.col("place"))
    records = runs.select(run.alias("run"), joined.alias("children"), F.posexplode("nodes").alias("i", "record"))
    siblings = F.concat(F.substring("children", F.lit(1), F.col("i") * DIGEST), F.substring("children", (F.col("i") + 1) * DIGEST + 1, F.lit(FAN * DIGEST)))
    return records.join(climbed, "run").select(
        "record.doc_id", "record.leaf", "subroot", F.lit(root["digest"] if root else None).cast("string").alias("root"),
        F.concat(siblings, "above").alias("proof"), F.get("folded", "i").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
