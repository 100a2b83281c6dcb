"""Merkle manifests: one root digest per dataset and a short inclusion proof for every row.

Each row is a leaf. The leaves of a group, such as a source, are sorted by id and form a tree whose
root is the group's ``subroot``. The subroots are sorted by group and form the top-level tree with
the ``root``. The root and a row's proof are enough to verify it, without the dataset or manifest.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    octet_length,
    struct,
    when,
)

from reelwise.llm.merkle import (
    LEVEL_SCHEMA,
    PROOF_TYPE,
    TreeShape,
    sha256_concat,
    compute_root_from_proof,
)
from reelwise.operators.lookups import Dimension, FactTable, lookup
from reelwise.operators.ordering import with_row_number
from reelwise.operators.unions import union_with_labels, union_all
from reelwise.sources.folders import (
    ScratchStorage,
    TableFolder,
    materialize,
    write_with_metrics,
)
from reelwise.sources.tables import create_literal_df

HEADER_METADATA_NAME = "_manifest"


@dataclass(frozen=True)
class RowFormat:
    """The ordered ``fields`` hashed into a leaf, and the id and group columns used to sort it."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    id_column: str = "doc_id"
    group_column: str = "source"

    def __post_init__(self) -> None:
        if not {self.id_column, self.group_column} <= set(self.fields):
            raise ValueError("A leaf must cover its row's id and group")

    def leaf(self) -> Column:
        """Hash all fields, encoding each as ``<UTF-8 byte count>:<value>``, or ``-`` if null."""
        values = (col(name).cast("string") for name in self.fields)
        length_prefixed = (
            concat(octet_length(value).cast("string"), lit(":"), value)
            for value in values
        )
        return sha256_concat(*(coalesce(field, lit("-")) for field in length_prefixed))

    def leaves(self, df: DataFrame) -> DataFrame:
        """Return the ``group``, ``id`` and leaf ``digest`` of each row."""
        leaves = df.select(self.group_column, self.id_column, self.leaf())
        return leaves.toDF("group", "id", "digest")


@dataclass(frozen=True)
class Manifest:
    """A stored manifest. ``n_levels`` counts the stored levels of its ``rows`` and ``groups`` trees."""

    folder: TableFolder
    root: str | None
    row_format: RowFormat
    shape: TreeShape
    n_levels: dict[str, int]

    @classmethod
    def open(cls, folder: TableFolder) -> Manifest:
        header = folder.read_note(HEADER_METADATA_NAME)
        if header is None:
            raise FileNotFoundError(f"{folder.path} holds no finished manifest")
        row_format = RowFormat(**header["row_format"])
        shape = TreeShape(**header["shape"])
        return cls(folder, header["root"], row_format, shape, header["n_levels"])

    def verify(self, df: DataFrame) -> DataFrame:
        """Verify a full or partial copy of the dataset against the manifest.

        Returns each row's id, the recorded ``leaf`` with its ``subroot``, ``root`` and ``proof``,
        the ``folded_root`` recomputed from that proof and the row's current values, and
        ``verified``, which is true if the two roots match. Columns that aren't hashed are ignored.

        A row is matched to the first leaf with the same digest, falling back to the first with the
        same id (null-safe). An unmatched row has no leaf or proof and fails verification. Duplicate
        rows each get a result, and empty input returns no rows. Rows missing from the copy are not
        reported; see ``missing_from``.
        """
        located = materialize(self._place(self._digests(df)))
        groups = (
            located.selectExpr("0L AS tree", "tree AS position").dropna().distinct()
        )
        root_proof = create_literal_df(
            df.sparkSession, [(0, [])], f"tree bigint, proof {PROOF_TYPE}"
        )
        groups = materialize(
            self.shape.with_proofs(
                groups, self._levels("groups"), root_proof
            ).selectExpr("position AS tree", "digest AS subroot", "proof")
        )
        located = lookup(located, groups.drop("proof"), "tree")
        proofs = self.shape.with_proofs(located, self._levels("rows"), groups)
        return proofs.select(
            col("id").alias(self.row_format.id_column),
            col("digest").alias("leaf"),
            "subroot",
            lit(self.root).cast("string").alias("root"),
            "proof",
            compute_root_from_proof(col("presented"), col("proof")).alias(
                "folded_root"
            ),
        ).withColumn("verified", expr("coalesce(folded_root = root, false)"))

    def missing_from(self, df: DataFrame) -> DataFrame:
        """Return the id and ``leaf`` of each recorded row that is missing or modified in ``df``."""
        actual = self._digests(df).selectExpr("presented AS digest").distinct()
        expected = self._levels("rows")[0].select("id", "digest").distinct()
        return expected.join(actual, "digest", "left_anti").select(
            col("id").alias(self.row_format.id_column), col("digest").alias("leaf")
        )

    def changes_since(self, previous: Manifest) -> DataFrame:
        """Return the ids whose rows differ from a previous manifest, without reading either dataset.

        ``n_added`` and ``n_removed`` count the rows added and removed per id, including duplicates.
        ``change`` is "added", "removed", or "changed" if both apply. Id matching is null-safe.
        Only the leaves of groups whose subroots differ are compared.
        """
        if self.row_format != previous.row_format:
            raise ValueError("Manifests of different row formats can't be compared")
        sides = {
            "now": self._leaves_unlike(previous),
            "then": previous._leaves_unlike(self),
        }
        change_type = when(col("n_removed") == 0, "added").when(
            col("n_added") == 0, "removed"
        )
        return (
            union_with_labels(sides, "side")
            .groupBy("id", "digest")
            .agg(expr("sum(if(side = 'now', 1, -1)) AS gain"))
            .where("gain != 0")
            .groupBy("id")
            .agg(
                expr("sum(greatest(gain, 0)) AS n_added"),
                expr("sum(greatest(-gain, 0)) AS n_removed"),
            )
            .withColumn("change", change_type.otherwise("changed"))
            .withColumnRenamed("id", self.row_format.id_column)
        )

    def updated(
        self, upserts: DataFrame, folder: TableFolder, deleted: DataFrame | None = None
    ) -> Manifest:
        """Write a new manifest with upserts and deletes applied, without reading unchanged rows.

        Recorded rows whose id is in ``upserts`` or ``deleted`` are removed, then all ``upserts``
        are inserted, including duplicates. Id matching is null-safe. The result equals running
        ``build_manifest`` on the updated dataset. This manifest is not modified. Its stored leaves
        are trusted, so run ``audit`` first if they may have been tampered with.
        """
        new_leaves = self.row_format.leaves(upserts)
        id_column = self.row_format.id_column
        ids = union_all(
            df.select(id_column) for df in (upserts, deleted) if df is not None
        )
        groups = self._levels("groups")[0].select(
            col("position").alias("tree"), "group"
        )
        with ScratchStorage() as scratch:
            changed_ids = scratch.store(ids.toDF("id").distinct())
            unchanged_leaves = lookup(
                self._levels("rows")[0],
                changed_ids,
                "id",
                how="left_anti",
                nulls_match=True,
            )
            leaves = (
                lookup(unchanged_leaves, groups, "tree")
                .select(new_leaves.columns)
                .union(new_leaves)
            )
            return _store_manifest(leaves, folder, self.row_format, self.shape)

    def audit(self) -> DataFrame:
        """Return the stored nodes whose digest differs from the one recomputed from the level below.

        Each row identifies a node by ``forest``, ``level``, ``tree`` and ``position``, with its
        ``stored`` and ``recomputed`` digest (null where the node is missing). The forest "header"
        refers to ``root``. An empty result means every stored leaf hashes up to that root. The
        dataset is not read, so the ids and group names stored with the digests are not checked.
        """
        join_keys = ["tree", "position"]

        def find_mismatches(
            forest: str, level: int, stored: DataFrame, recomputed: DataFrame
        ) -> DataFrame:
            stored = stored.selectExpr(*join_keys, "digest AS stored")
            joined = stored.join(
                recomputed.selectExpr(*join_keys, "digest AS recomputed"),
                join_keys,
                "full",
            )
            labels = lit(forest).alias("forest"), lit(level).alias("level")
            return joined.where("NOT stored <=> recomputed").select(*labels, "*")

        forests = {forest: self._levels(forest) for forest in self.n_levels}
        subroots = forests["rows"][-1].selectExpr(
            "0L AS tree", "tree AS position", "digest"
        )
        root = create_literal_df(
            self.folder.spark, [(0, 0, self.root, 1)], LEVEL_SCHEMA
        )
        mismatches = [
            find_mismatches(
                forest,
                i * self.shape.stride,
                upper_level,
                self.shape.next_level(lower_level),
            )
            for forest, levels in forests.items()
            for i, (lower_level, upper_level) in enumerate(pairwise(levels), start=1)
        ]
        mismatches.append(find_mismatches("groups", 0, forests["groups"][0], subroots))
        return union_all(
            [*mismatches, find_mismatches("header", 0, root, forests["groups"][-1])]
        )

    def _leaves_unlike(self, other: Manifest) -> DataFrame:
        # Leaf digests include the group, so equal subroots always belong to the same group.
        subroots, other_subroots = (
            manifest._levels("groups")[0] for manifest in (self, other)
        )
        changed_trees = subroots.join(other_subroots, "digest", "left_anti").selectExpr(
            "position AS tree"
        )
        leaves = lookup(
            self._levels("rows")[0], materialize(changed_trees), "tree", how="left_semi"
        )
        return leaves.select("id", "digest")

    def _levels(self, forest: str) -> list[DataFrame]:
        folder = self.folder / forest
        level_indices = range(1, self.n_levels[forest])
        upper_levels = (
            folder.read(f"level_{i * self.shape.stride}", LEVEL_SCHEMA)
            for i in level_indices
        )
        return [folder.read("level_0"), *upper_levels]

    def _digests(self, df: DataFrame) -> DataFrame:
        row_id = col(self.row_format.id_column).alias("id")
        return materialize(df.select(row_id, self.row_format.leaf().alias("presented")))

    def _place(self, digests: DataFrame) -> DataFrame:
        leaves = self._levels("rows")[0].withColumnRenamed("digest", "presented")

        def build_leaf_lookup(key: str) -> Dimension:
            first_location = F.min(struct("tree", "position")).alias(f"by_{key}")
            return Dimension(
                leaves.groupBy(key).agg(first_location), [key], nulls_match=key == "id"
            )

        joined = FactTable(digests).lookup(
            build_leaf_lookup("presented"), build_leaf_lookup("id")
        )
        location = coalesce("by_presented", "by_id").alias("place")
        return joined.select(*digests.columns, location).select(
            *digests.columns, "place.*"
        )


def build_manifest(
    df: DataFrame,
    folder: TableFolder,
    row_format: RowFormat = RowFormat(),
    shape: TreeShape = TreeShape(),
) -> Manifest:
    """Hash each row once, without truncation, and write the manifest to a folder that has none.

    Null ids and groups sort first, and strings sort by their UTF-8 bytes. Rows with the same id
    are ordered by leaf digest, and each duplicate row gets its own leaf. Columns not listed in
    ``row_format`` are ignored. The root of an empty dataset is ``None``.
    The header is written last, so an interrupted build can't be opened and is safe to retry.
    """
    return _store_manifest(row_format.leaves(df), folder, row_format, shape)


def _store_manifest(
    leaves: DataFrame, folder: TableFolder, row_format: RowFormat, shape: TreeShape
) -> Manifest:
    if folder.read_note(HEADER_METADATA_NAME) is not None:
        raise FileExistsError(f"{folder.path} holds a manifest already")
    with ScratchStorage() as scratch:
        # Unlike a per-group window, a global sort spreads a large group across many tasks.
        ranked = scratch.store(
            with_row_number(leaves, ["group", "id", "digest"], "rank")
        )
        metric_exprs = {"n_groups": count("*"), "widest": F.max("width")}
        groups, metrics = write_with_metrics(
            scratch.store, _index_groups(ranked), **metric_exprs
        )
        group_lookup = Dimension(groups, ["group"], nulls_match=True, counts="width")
        joined = FactTable(ranked).lookup(group_lookup)
        n_groups = metrics["n_groups"]
        leaves = joined.selectExpr(
            "tree", "rank - start AS position", "digest", "width", "id"
        )
        row_levels = _store_levels(
            leaves, metrics["widest"] or 0, shape, folder / "rows"
        )
        subroots = row_levels[-1].join(groups.select("tree", "group"), "tree")
        leaves = subroots.selectExpr(
            "0L AS tree", "tree AS position", "digest", f"{n_groups}L AS width", "group"
        )
        group_levels = _store_levels(leaves, n_groups, shape, folder / "groups")

    header = {
        "root": group_levels[-1].first().digest if n_groups else None,
        "row_format": asdict(row_format),
        "shape": asdict(shape),
        "n_levels": {"rows": len(row_levels), "groups": len(group_levels)},
    }
    folder.write_note(HEADER_METADATA_NAME, header)
    return Manifest.open(folder)


def verify_proofs(
    df: DataFrame,
    root: str,
    row_format: RowFormat = RowFormat(),
    proof_column: str = "proof",
) -> DataFrame:
    """Add ``verified``, which is true if a row and its proof hash to the trusted root.

    Intended for data consumers, this needs no manifest and no shuffle. A row with a null proof
    fails verification. All rows and columns are kept, except an existing ``verified`` is replaced.
    """
    computed_root = compute_root_from_proof(row_format.leaf(), col(proof_column))
    return df.withColumn("verified", coalesce(computed_root == root, lit(False)))


def _index_groups(ranked: DataFrame) -> DataFrame:
    """Return each group's zero-based ``tree`` index, ``start`` rank and row count (``width``)."""
    rank_ranges = ranked.groupBy("group").agg(
        F.min("rank").alias("start"), count("*").alias("width")
    )
    return with_row_number(rank_ranges, ["start"], "tree").withColumn(
        "tree", col("tree") - 1
    )


def _store_levels(
    leaves: DataFrame, max_width: int, shape: TreeShape, folder: TableFolder
) -> list[DataFrame]:
    levels = [folder.write("level_0", leaves)]
    for i in range(1, shape.n_strides(max_width) + 1):
        levels.append(
            folder.write(f"level_{i * shape.stride}", shape.next_level(levels[-1]))
        )
    return levels
