"""Merkle forests that store only every few levels of each tree.

While a level has more than one node, each group of ``arity`` consecutive nodes is hashed into a
parent, the SHA-256 of their hex digests; the last group may be smaller, even a single node. The
levels between two stored levels split into aligned subtrees of bounded size. Each subtree is
recomputed in a single row from its stored nodes, supplies the sibling hashes that proofs need, and
is then discarded. No task holds more of a tree than that, regardless of the tree's size.

A level is a table of ``tree``, ``position`` (0-based), ``digest`` and ``width``, the tree's node
count at that level. Once a tree reaches its root, the root is carried through all higher levels.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    flatten,
    get,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from reelwise.llm.columns import make_struct, with_struct_fields
from reelwise.operators.lookups import lookup

LEVEL_SCHEMA = "tree bigint, position bigint, digest string, width bigint"
# A proof has one step per level, from leaf to root, holding the left and right sibling hashes.
PROOF_TYPE = "array<struct<left: array<string>, right: array<string>>>"


def sha256_concat(*parts: Column) -> Column:
    """Return the hex SHA-256 of the concatenated strings and string arrays."""
    return sha2(concat_ws("", *parts), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf and its proof. Returns null if the proof is null."""
    return aggregate(
        proof, leaf, lambda node, step: sha256_concat(step.left, node, step.right)
    )


def flatten_proof(proof: Column) -> Column:
    """Flatten a proof into an array of digests, ordered by level and then left to right."""
    return flatten(transform(proof, lambda step: concat(step.left, step.right)))


@dataclass(frozen=True)
class TreeShape:
    """Tree layout: nodes have up to ``arity`` children, and every ``stride``-th level is stored.

    A larger stride stores fewer nodes and needs fewer shuffles, but recomputes more per proof.
    """

    arity: int = 3
    stride: int = 4

    def __post_init__(self) -> None:
        if self.arity < 2 or self.stride < 1 or self.span > 2**16:
            raise ValueError("A subtree needs from 2 to 65,536 stored nodes")

    @property
    def span(self) -> int:
        """The number of stored nodes under one node of the next stored level."""
        return self.arity**self.stride

    def n_strides(self, n_leaves: int) -> int:
        """Return the number of stored levels above the leaves, including the root (at least 1)."""
        return (
            1
            if n_leaves <= self.span
            else 1 + self.n_strides(-(-n_leaves // self.span))
        )

    def next_level(self, level: DataFrame) -> DataFrame:
        """Compute the next stored level, ``stride`` levels higher."""
        return self._regenerate(self._in_subtrees(level)).selectExpr(
            "tree",
            "subtree AS position",
            f"nodes_{self.stride}[0] AS digest",
            f"(width - 1) div {self.span} + 1 AS width",
        )

    def with_proofs(
        self, leaves: DataFrame, levels: Sequence[DataFrame], root_proofs: DataFrame
    ) -> DataFrame:
        """Add the stored ``digest`` and the ``proof`` to rows that identify a leaf of a ``tree``.

        ``levels`` are the stored levels, from leaves to roots. ``root_proofs`` holds, per ``tree``,
        the part of the ``proof`` above its root. Proofs are built top-down from there, and only the
        subtrees above a requested leaf are recomputed, once each. Full proofs are never shuffled.
        """
        proofs = root_proofs.select(
            "tree", lit(0).cast("bigint").alias("position"), "proof"
        )
        for height in reversed(range(len(levels) - 1)):
            parents = self._ancestors(leaves, height + 1).toDF("tree", "subtree")
            stored_nodes = self._in_subtrees(levels[height]).join(
                parents, parents.columns, "left_semi"
            )
            parent_proofs = proofs.selectExpr(
                "tree", "position AS subtree", "proof AS above"
            )
            subtrees = self._regenerate(stored_nodes).join(
                parent_proofs, parents.columns
            )

            nodes = self._ancestors(leaves, height) if height else leaves
            offset = (col("position") % self.span).cast("int")
            proofs = lookup(
                self._in_subtrees(nodes), subtrees, *parents.columns
            ).select(
                *nodes.columns,
                get("nodes_0", offset).alias("digest"),
                concat(self._steps(offset), "above").alias("proof"),
            )
        return proofs

    def _in_subtrees(self, nodes: DataFrame) -> DataFrame:
        return nodes.withColumn("subtree", expr(f"position div {self.span}"))

    def _ancestors(self, leaves: DataFrame, height: int) -> DataFrame:
        position_expr = f"position div {self.span**height} AS position"
        return leaves.selectExpr("tree", position_expr).distinct()

    def _regenerate(self, stored_nodes: DataFrame) -> DataFrame:
        """Return one row per subtree with the digests of each level, from ``nodes_0`` to its root."""
        sorted_digests = sort_array(collect_list(struct("position", "digest")))[
            "digest"
        ]
        subtrees = stored_nodes.groupBy("tree", "subtree").agg(
            F.max("width").alias("width"), sorted_digests.alias("nodes_0")
        )
        for level in range(self.stride):
            nodes = col(f"nodes_{level}")
            parents = when(self._has_several(level), self._parents(nodes)).otherwise(
                nodes
            )
            subtrees = with_struct_fields(
                subtrees, make_struct(**{f"nodes_{level + 1}": parents})
            )
        return subtrees

    def _parents(self, nodes: Column) -> Column:
        starts = sequence(lit(1), size(nodes), lit(self.arity))
        return transform(
            starts, lambda start: sha256_concat(F.slice(nodes, start, self.arity))
        )

    def _has_several(self, level: int) -> Column:
        """Check whether the full tree has more than one node at this subtree level."""
        return col("width") > self.arity**level

    def _steps(self, offset: Column) -> Column:
        """Return the proof steps from the stored node at ``offset`` to its subtree's root."""
        steps, n_steps = [], lit(0)
        for level in range(self.stride):
            nodes = col(f"nodes_{level}")
            index = (offset / self.arity**level).cast("int")
            n_left = index % self.arity
            left = F.slice(nodes, index - n_left + 1, n_left)
            steps.append(
                make_struct(
                    left=left, right=F.slice(nodes, index + 2, self.arity - 1 - n_left)
                )
            )
            n_steps += self._has_several(level).cast("int")
        return F.slice(array(*steps), 1, n_steps)
