"""Merkle manifests: a root hash for a dataset and an inclusion proof for each row.

Each group has a Merkle tree whose leaves are its rows in id order, and the groups' subroots are the
leaves of a top-level tree. Digests are lower-case hex SHA-256. A parent is the hash of its
children's concatenated hex digests; a trailing child without siblings is hashed alone. Rows are
never sorted: :mod:`shelfdrift.llm.bitmap_rank` assigns each leaf a position, which maps to a block
and a slot within it. Each block is reduced by several levels at once, and its root fills a slot in
the next tier. Proofs are propagated top-down, once per block. No Python runs on the executors.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfdrift.llm.bitmap_rank import with_positions
from shelfdrift.operators.joins import null_safe_join, hint_shuffle_join
from shelfdrift.operators.ranking import with_running_total
from shelfdrift.operators.rows import across_tasks, with_pushdown_barrier
from shelfdrift.sources.workspace import materialize

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCK_SLOTS = 256


def leaf_digest(fields: Sequence[Column | str] = DOCUMENT_FIELDS) -> Column:
    """Hash the fields, each encoded as ``<UTF-8 byte length>:<value>``, or ``-`` if null."""
    strings = (
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    )
    prefixed = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in strings
    )
    return F.sha2(F.concat(*(F.coalesce(value, F.lit("-")) for value in prefixed)), 256)


def build_manifest(
    documents: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    group_col: str = "lang",
    fanout: int = 2,
    **extra_cols: Column,
) -> DataFrame:
    """Build a Merkle manifest with one row per input row.

    The output columns are ``doc_id``, ``group``, ``position``, ``leaf``, ``subroot``, ``root`` and
    ``proof``, plus the expressions in ``extra_cols``. For each level from leaf to root, a proof
    lists the siblings ``before`` and ``after`` the row's node. A group with a single leaf uses it
    as its subroot, and a single subroot is also the root.

    Groups are in byte order, nulls first. Within a group, null ids come first, ties on id are
    broken by leaf hash, and duplicate rows each get a leaf. Text of any length is hashed at scan
    time and never shuffled; null and empty text hash differently. Other columns are ignored. Empty
    input produces an empty manifest.
    """
    leaves = documents.select(
        F.col(group_col).cast("string").alias("group"),
        F.col("doc_id").cast("long").alias("id"),
        leaf_digest(fields).alias("node"),
        F.struct(
            "doc_id", *(value.alias(name) for name, value in extra_cols.items())
        ).alias("load"),
    )
    group_trees = _MerkleForest(with_positions(materialize(leaves), "node"), fanout)

    subroots = with_running_total(
        group_trees.tops.withColumn("one", F.lit(1)), ["one"], ["group"], "one"
    )
    subroots = subroots.select(
        F.lit("").alias("group"),
        (F.col("rank") - 1).alias("position"),
        F.col("size").alias("width"),
        "node",
        F.col("group").alias("load"),
    )
    root_tree = _MerkleForest(subroots, fanout)
    empty_proof = (
        F.array().cast("array<struct<before: string, after: string>>").alias("proof")
    )
    group_proofs = root_tree.leaves(
        root_tree.tops.select("group", F.col("node").alias("root"), empty_proof)
    )
    group_proofs = group_proofs.selectExpr(
        "load AS group", "node AS subroot", "root", "proof"
    )
    return group_trees.leaves(group_proofs).select(
        "load.doc_id",
        "group",
        "position",
        F.col("node").alias("leaf"),
        "subroot",
        "root",
        "proof",
        *(F.col("load")[name].alias(name) for name in extra_cols),
    )


def folded_root(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """Recompute the root from a leaf and its proof; it matches only if the row is unchanged."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, step: F.sha2(F.concat(step["before"], acc, step["after"]), 256),
    )


def proof_digest(proof: Column | str = "proof") -> Column:
    """Hash all siblings in a proof, level by level and from left to right."""
    siblings = F.transform(proof, lambda step: F.concat(step["before"], step["after"]))
    return F.sha2(F.array_join(siblings, ""), 256)


def audit_dataset(
    documents: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: Sequence[str] = DOCUMENT_FIELDS,
) -> DataFrame:
    """Verify a dataset against a root hash, returning ``doc_id`` and ``finding`` per mismatch.

    The finding is ``added``, ``missing`` or ``altered``; a change in a row's duplicate count is
    also reported. Manifest entries whose proofs do not verify against ``root`` are ignored.
    """
    expected = manifest.filter(folded_root("leaf") == root).select(
        "doc_id", "leaf", F.lit(-1)
    )
    actual = documents.select(
        "doc_id", leaf_digest(fields).alias("leaf"), F.lit(1).alias("rows")
    )
    count_diffs = (
        actual.union(expected)
        .groupBy("doc_id", "leaf")
        .agg(F.sum("rows").alias("rows"))
    )
    finding = F.when(F.min("rows") > 0, "added").when(F.max("rows") < 0, "missing")
    mismatches = count_diffs.filter("rows != 0").groupBy("doc_id")
    return mismatches.agg(finding.otherwise("altered").alias("finding"))


class _MerkleForest:
    """One Merkle tree per group.

    Input rows have a ``group``, the group's leaf count (``width``), a ``position``, a hash
    (``node``) and a payload (``load``).
    """

    def __init__(self, nodes: DataFrame, fanout: int):
        self._fanout, self._tiers = fanout, []
        self._levels = max(1, round(math.log(BLOCK_SLOTS, fanout)))
        self._slots = fanout**self._levels
        max_width = math.inf
        while max_width > 1:
            self._tiers.append(materialize(self._blocks(nodes)))
            nodes = self._tiers[-1].select(
                "group",
                F.col("block").alias("position"),
                F.expr(f"(width + {self._slots - 1}) div {self._slots}").alias("width"),
                F.col(f"level{self._levels}")[0].alias("node"),
                F.lit(0).alias("load"),
            )
            max_width = nodes.agg(F.max("width")).first()[0] or 0
        self.tops = nodes.select("group", "node")

    def leaves(self, proofs: DataFrame) -> DataFrame:
        """Return each leaf with its ``proof``: the path to its tree's root, then its group's proof.

        ``proofs`` has one row per group; its other columns are passed through unchanged.
        """
        passthrough_cols = proofs.drop("group", "proof").columns
        proofs = proofs.withColumn("position", F.lit(0).cast("long"))
        for blocks in reversed(self._tiers):
            proofs = proofs.select(
                "group", F.col("position").alias("block"), *passthrough_cols, "proof"
            )
            blocks = null_safe_join(
                blocks, hint_shuffle_join(materialize(proofs)), ["group", "block"]
            )
            proofs = across_tasks(blocks, "group", "block").select(
                "group",
                *passthrough_cols,
                F.inline(F.transform("level0", self._proven)),
            )
        return proofs

    def _blocks(self, nodes: DataFrame) -> DataFrame:
        """Return one row per block with its payloads and its hashes from ``level0`` to its root."""
        slot = F.struct(F.col("position") % self._slots, F.struct("node", "load"))
        block = F.expr(f"position div {self._slots}").alias("block")
        slot_map = F.map_from_entries(F.collect_list(slot)).alias("keyed")
        blocks = nodes.groupBy("group", "width", block).agg(slot_map)
        indices = F.sequence(F.lit(0), F.size("keyed") - 1)
        slots = F.transform(indices, lambda index: F.col("keyed")[index])
        blocks = with_pushdown_barrier(
            blocks.withColumn("slots", slots), "slots"
        ).selectExpr(
            "group", "width", "block", "slots.load AS loads", "slots.node AS level0"
        )
        for level in range(self._levels):
            blocks = blocks.withColumn(f"level{level + 1}", self._parents(level))
        return blocks

    def _parents(self, level: int) -> Column:
        nodes = F.col(f"level{level}")

        def hash_children(start: Column) -> Column:
            return F.sha2(F.array_join(F.slice(nodes, start, self._fanout), ""), 256)

        parents = F.transform(
            F.sequence(F.lit(1), F.size(nodes), F.lit(self._fanout)), hash_children
        )
        return F.when(self._goes_on(level), parents).otherwise(nodes)

    def _proven(self, node: Column, slot: Column) -> Column:
        def build_proof_step(level: int) -> Column:
            nodes = F.col(f"level{level}")
            index = (slot / self._fanout**level).cast("int")
            num_before = index % self._fanout
            sides = {
                "before": F.slice(nodes, index - num_before + 1, num_before),
                "after": F.slice(nodes, index + 2, self._fanout - 1 - num_before),
            }
            siblings = (
                F.array_join(side, "").alias(name) for name, side in sides.items()
            )
            return F.when(self._goes_on(level), F.struct(*siblings))

        steps = F.array_compact(F.array(*map(build_proof_step, range(self._levels))))
        return F.struct(
            (F.col("block") * self._slots + slot).alias("position"),
            node.alias("node"),
            F.col("loads")[slot].alias("load"),
            F.concat(steps, "proof").alias("proof"),
        )

    def _goes_on(self, level: int) -> Column:
        """Return whether the block's group has more than one node at ``level`` of this tier."""
        return F.col("width") > self._fanout**level
