"""A Merkle tree over documents, with a proof for each of them.

Every document is hashed into a leaf. The leaves of a language form a tree, and
the languages' roots form another on top of it, so that one hash stands for the
whole data set and any document can be checked against it with a few siblings.

Nodes are labelled with the interval of leaves they cover. On each level the
intervals are cut at multiples of one width, so a node finds its parent in the
bucket of that width, as the interval that contains its own. What the parent's
interval holds besides the node's are its siblings. Parents receive their own
ancestors first: each join then meets at most ``FANOUT`` rows per key, and the
rows per level shrink by that factor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnguard.llm.components import stored
from txnguard.llm.tokens import partition_bases
from txnguard.session import small_side

#: Consecutive nodes that are hashed into one parent.
FANOUT = 8

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 of a document's ``FIELDS``: each its UTF-8 byte count, a colon and
    its value, or a dash for null. ``changed`` gives other values for fields."""
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*(
        F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def _ranked(df: DataFrame, *keys: str) -> DataFrame:
    """Add ``rank``, the 0-based position in the order of ``keys`` over all rows."""
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    ordered = stored(df.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "*", F.spark_partition_id().alias("part"), place.alias("place"), F.lit(1).alias("one")), "manifest-order")
    return ordered.join(F.broadcast(partition_bases(ordered, "part", "one")), "part") \
        .withColumn("rank", F.col("place") + F.col("base")).drop("part", "place", "one", "base")


def _bucket(level: int) -> Column:
    return F.expr(f"low div {FANOUT ** level}")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of each level above ``leaves`` (tree, size, low, high, digest)."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels, below = [], leaves
    while largest > FANOUT ** len(levels):
        width = len(levels)
        children = F.array_sort(F.collect_list(F.struct("low", "high", "digest")))
        below = stored(
            below.where(F.col("size") > FANOUT ** width).groupBy("tree", "size", _bucket(width + 1).alias("bucket"))
            .agg(F.min("low").alias("low"), F.max("high").alias("high"), children.alias("children"))
            .withColumn("digest", F.sha2(F.array_join("children.digest", ""), 256)), "manifest-nodes")
        levels.append(below)
    return levels


def _with_path(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Add ``root``, the hash of the leaf's tree, and ``path``: for each level
    the digests of the siblings ``before`` and ``after``, from the leaf upwards."""
    no_path = F.expr("cast(array() AS array<struct<before: string, after: string>>)")
    siblings = F.expr("""array(struct(
        array_join(filter(p_children, c -> c.high <= low).digest, '') AS before,
        array_join(filter(p_children, c -> c.low >= high).digest, '') AS after))""")
    *nodes, top = [leaves, *levels]
    done = top.withColumns({"root": F.col("digest"), "path": no_path})
    for level, below in reversed(list(enumerate(nodes, 1))):
        parents = done.select(*(F.col(c).alias(f"p_{c}") for c in (
            "tree", "bucket", "low", "high", "children", "root", "path")))
        inside = (F.col("low") >= F.col("p_low")) & (F.col("high") <= F.col("p_high"))
        joined = below.join(parents, (F.col("tree") == F.col("p_tree")) & (_bucket(level) == F.col("p_bucket")) & inside,
                            "left")
        # A tree's root has no parent.
        done = joined.select(*below.columns, F.coalesce("p_root", "digest").alias("root"),
                             F.coalesce(F.concat(siblings, "p_path"), no_path).alias("path"))
    return done


def folded(digest: Column | str, path: Column | str) -> Column:
    """The root that a leaf with this digest has under the siblings of ``path``."""
    return F.aggregate(path, F.col(digest) if isinstance(digest, str) else digest,
                       lambda done, level: F.sha2(F.concat(level["before"], done, level["after"]), 256))


def manifest(docs: DataFrame, **carried: Column) -> DataFrame:
    """Hash all documents into one tree and give each its proof.

    ``docs`` has the columns of ``FIELDS``. Returns doc_id, leaf, subroot (the
    tree of its language; a null language has its own), root, path (the siblings
    from the leaf to the root) and the columns ``carried``, each computed from
    the document's row. Leaves are ordered by doc_id (null first) and then by
    digest, so repeated rows have a leaf each and input order changes nothing.
    No documents give no rows; other columns of ``docs`` are ignored.
    """
    rows = stored(docs.select("doc_id", "lang", leaf_digest().alias("digest"),
                              *(column.alias(name) for name, column in carried.items())), "manifest-leaves")
    ranked = _ranked(rows, "lang", "doc_id", "digest")
    trees = stored(ranked.groupBy(F.col("lang").alias("of_lang")).agg(
        F.min("rank").alias("tree"), F.count("*").alias("size")), "manifest-trees")
    leaves = ranked.join(small_side(trees), F.col("lang").eqNullSafe(F.col("of_lang"))).select(
        *rows.columns, "tree", "size", (F.col("rank") - F.col("tree")).alias("low"),
        (F.col("rank") - F.col("tree") + 1).alias("high"))
    levels = _levels(leaves)
    width = [FANOUT ** level for level in range(len(levels) + 1)]
    roots = [nodes.where((F.col("size") <= width[level]) & (F.lit(level == 0) | (F.col("size") > width[level - 1])))
             .select("tree", "digest") for level, nodes in enumerate([leaves, *levels])]
    subroots = roots[0]
    for more in roots[1:]:
        subroots = subroots.unionByName(more)
    subroots = _ranked(subroots, "tree").select(
        F.col("tree").alias("start"), "digest", F.lit(0).cast("long").alias("tree"), F.lit(trees.count()).alias("size"),
        F.col("rank").alias("low"), (F.col("rank") + 1).alias("high"))
    tops = stored(_with_path(subroots, _levels(subroots)).select(
        "start", F.col("root").alias("top"), F.col("path").alias("top_path")), "manifest-subroots")
    return _with_path(leaves, levels).join(small_side(tops), F.col("tree") == F.col("start")).select(
        "doc_id", F.col("digest").alias("leaf"), F.col("root").alias("subroot"), F.col("top").alias("root"),
        F.concat("path", "top_path").alias("path"), *carried)


def verified_copies(docs: DataFrame, received: Column) -> DataFrame:
    """Check copies of documents against the manifest of the originals.

    ``received`` is the text as the copy has it. Returns doc_id, leaf, subroot,
    root, proof_sha256 (hash of all siblings in the path's order), folded_root
    (the root that the copy leads to) and verified (whether that is the root).
    """
    proofs = manifest(docs, received=leaf_digest(text=received))
    siblings = F.array_join(F.transform("path", lambda level: F.concat(level["before"], level["after"])), "")
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                         folded("received", "path").alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))
