"""Merkle manifest: a single root hash for a dataset, plus an inclusion proof (witness) for every row.

Leaves are appended in order to a frontier of incomplete subtrees. Each subtree tracks the partial witnesses of its
leaves, which are extended whenever a sibling completes. Tasks do this for aligned blocks of leaves. The block roots are
then combined the same way, tier by tier, followed by the group roots. The witness of each block root is propagated back
down to its leaves, so only digests are shuffled, never the per-leaf witnesses.

Digests are lowercase hex SHA-256. A parent is the digest of its children's concatenated digests.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.batches import lengths_to_offsets, lists_from_offsets
from ledgerspark.llm.ranks import with_running_totals
from ledgerspark.operators.skew import lookup_join
from ledgerspark.sources.workspace import materialize

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_WITNESS_SCHEMA = "array<struct<left: string, right: string>>"
_WITNESS_STEP_TYPE = pa.struct({"left": pa.string(), "right": pa.string()})


def leaf_digest(fields: Sequence[Column | str] = DOCUMENT_FIELDS) -> Column:
    """Hash a row's fields, serializing each as ``<byte length>:<value>``, or as ``-`` if null."""
    values = [
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    length_prefixed = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return F.sha2(
        F.concat(*(F.coalesce(value, F.lit("-")) for value in length_prefixed)), 256
    )


def compute_root_from_witness(
    leaf: Column | str, witness: Column | str = "witness"
) -> Column:
    """Recompute the Merkle root from a leaf and the sibling digests in its witness."""
    return F.aggregate(
        witness,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


def build_manifest(
    df: DataFrame,
    fields: Sequence[Column | str] = DOCUMENT_FIELDS,
    key: str = "doc_id",
    group: str = "source",
    carry: Sequence[Column | str] = (),
    arity: int = 3,
    block_height: int = 7,
) -> DataFrame:
    """Return each row's ``key`` and ``carry`` columns with its ``leaf``, ``subroot``, ``root`` and ``witness``.

    Leaves are sorted by key within each group. Every ``arity`` consecutive nodes get a parent, as do any trailing nodes
    (even a single one), until one node remains. The subroots, sorted by group as a string, are combined into the root
    the same way. A witness has one step per level, holding the ``left`` and ``right`` siblings. A task holds one block
    of ``arity ** block_height`` nodes at a time, so groups can be any size; the block size does not affect the result.

    Texts of any length are read once and hashed in full, and null fields hash differently from empty ones. Null groups
    and null keys sort first. Rows with the same key are ordered by leaf, and duplicate rows each get a leaf. A group's
    only leaf is its own subroot. Empty input gives empty output, and unreferenced columns are ignored.
    """
    return _build_manifest_from_leaves(
        _build_leaves(df, leaf_digest(fields), group, [key, *carry]),
        key,
        _BlockHasher(arity, block_height),
    )


def update_manifest(
    manifest: DataFrame,
    upserts: DataFrame,
    deleted_keys: DataFrame | None = None,
    fields: Sequence[Column | str] = DOCUMENT_FIELDS,
    key: str = "doc_id",
    group: str = "source",
    arity: int = 3,
    block_height: int = 7,
) -> DataFrame:
    """Return the manifest after applying ``upserts`` and removing ``deleted_keys``.

    The result matches a full ``build_manifest``, but only the upserted rows are hashed: all others reuse their stored
    leaves, so their texts are not needed. Every witness is regenerated to match the new root. The manifest must include
    its ``group`` column and have been built with the same ``fields``; the result includes that column too.

    An upsert replaces all existing rows with its key (compared null-safely) and takes precedence over a delete.
    Duplicate rows each get a leaf. Either side may be empty, and a group with no rows left is dropped from the tree.
    """
    if group not in manifest.columns:
        raise ValueError(
            f"build the manifest with carry=[{group!r}] to be able to revise it"
        )
    new_leaves = materialize(
        _build_leaves(upserts, leaf_digest(fields), group, [key, group]), "added-leaves"
    )
    # Wrap keys in structs for a null-safe join: structs containing null compare equal, but bare null keys do not.
    stale_keys = new_leaves.select(
        F.struct(F.col("row")[key].alias(key)).alias("whole_key")
    )
    if deleted_keys is not None:
        stale_keys = stale_keys.union(deleted_keys.select(F.struct(key)))
    existing = manifest.select(key, group, "leaf", F.struct(key).alias("whole_key"))
    unchanged = existing.join(stale_keys.distinct(), "whole_key", "left_anti")
    leaves = _build_leaves(unchanged, F.col("leaf"), group, [key, group]).union(
        new_leaves
    )
    return _build_manifest_from_leaves(leaves, key, _BlockHasher(arity, block_height))


def verify_texts(docs: DataFrame, presented: str = "presented_text") -> DataFrame:
    """Build a manifest of ``docs`` and verify each document's ``presented`` text against it.

    Returns ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (the digest of the witness siblings),
    ``folded_root`` (the root recomputed from the presented text) and ``verified`` (whether the two roots match). A null
    text only matches null. Other edge cases are handled as in ``build_manifest``.
    """
    presented_leaf = leaf_digest(
        [presented if name == "text" else name for name in DOCUMENT_FIELDS]
    )
    siblings = F.transform(
        "witness", lambda step: F.concat(step["left"], step["right"])
    )
    proofs = build_manifest(docs, carry=[presented_leaf.alias("presented")]).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        compute_root_from_witness("presented").alias("folded_root"),
    )
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))


def audit_rows(
    df: DataFrame,
    manifest: DataFrame,
    trusted_root: str,
    fields: Sequence[Column | str] = DOCUMENT_FIELDS,
    key: str = "doc_id",
) -> DataFrame:
    """Reconcile ``df`` with its manifest and return a ``status`` for every key in either.

    The status is ``forged`` if a manifest leaf fails verification against ``trusted_root``, ``missing`` if the key is
    only in the manifest, ``unlisted`` if it is only in ``df``, ``altered`` if the leaves or their counts differ, and
    ``intact`` otherwise. Null is treated as a regular key.
    """
    actual = df.select(
        F.col(key).alias("key"),
        leaf_digest(fields).alias("leaf"),
        F.lit(None).alias("is_proven"),
    )
    expected = manifest.select(
        key, "leaf", compute_root_from_witness("leaf").eqNullSafe(trusted_root)
    )
    grouped_leaves = actual.union(expected).groupBy("key", "leaf")
    leaf_counts = grouped_leaves.agg(
        F.expr("count_if(is_proven is null) as found"),
        F.count("is_proven").alias("listed"),
        F.min("is_proven").alias("is_proven"),
    )
    status = F.expr(
        "case when not min(is_proven) then 'forged' when sum(found) = 0 then 'missing' "
        "when sum(listed) = 0 then 'unlisted' when max(found != listed) then 'altered' else 'intact' end"
    )
    return leaf_counts.groupBy("key").agg(status).toDF(key, "status")


class MerkleFrontier:
    """Incremental builder that tracks the incomplete subtrees of a Merkle tree of known ``height``.

    ``witnesses`` holds each appended node's partial witness as indices into ``steps``. All nodes in a subtree share
    that subtree's step, so completing a sibling updates all their witnesses at once.
    """

    def __init__(self, arity: int, height: int):
        self._arity = arity
        self._open: list[list[tuple[str, dict, list]]] = [[] for _ in range(height)]
        self.steps: list[dict[str, str]] = []
        self.witnesses: list[list[int]] = []
        self.root: str | None = None

    def append(self, digest: str) -> None:
        """Append a node at the lowest level."""
        self.witnesses.append([])
        self._complete(0, digest, self.witnesses[-1:])

    def finish(self) -> None:
        """Close any incomplete subtrees to compute ``root``."""
        for level in range(len(self._open)):
            if self._open[level]:
                self._close(level)

    def _complete(self, level: int, digest: str, witnesses: list[list[int]]) -> None:
        if level == len(self._open):
            self.root = digest
            return
        siblings = self._open[level]
        step = {"left": "", "right": ""}
        for sibling_digest, sibling_step, _ in siblings:
            step["left"] += sibling_digest
            sibling_step["right"] += digest
        for witness in witnesses:
            witness.append(len(self.steps))
        self.steps.append(step)
        siblings.append((digest, step, witnesses))
        if len(siblings) == self._arity:
            self._close(level)

    def _close(self, level: int) -> None:
        digests, _, witnesses = zip(*self._open[level])
        self._open[level] = []
        self._complete(
            level + 1,
            sha256("".join(digests).encode()).hexdigest(),
            list(chain(*witnesses)),
        )


@dataclass(frozen=True)
class _BlockHasher:
    """Hashes aligned blocks of nodes in a task. Each node has a ``tree``, that tree's ``size`` and a ``position``."""

    arity: int
    height: int

    def __post_init__(self) -> None:
        if self.arity < 2 or self.height < 1:
            raise ValueError(
                "need an arity of at least 2 and a block height of at least 1"
            )

    @property
    def size(self) -> int:
        return self.arity**self.height

    def gather(self, nodes: DataFrame) -> DataFrame:
        """Repartition by block and sort by position. A block's header row has a null ``node``, so it sorts first."""
        block_id = F.expr(f"position div {self.size}")
        return nodes.repartition("tree", block_id).sortWithinPartitions(
            "tree", "position", "node"
        )

    def roots(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each block's root as a node of the next tier."""
        for block in self._split(batches):
            first_row = block[:1].to_pylist()[0]
            next_tier = {
                "size": -(-first_row["size"] // self.size),
                "position": first_row["position"] // self.size,
            }
            yield pa.RecordBatch.from_pylist(
                [first_row | next_tier | {"node": self._appended(block).root}]
            )

    def witnesses(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield nodes with full witnesses: the steps within the block, then the upper steps from its header row."""
        for block in self._split(batches):
            header, nodes = block[:1].to_pylist()[0], block[1:]
            frontier = self._appended(nodes)
            steps = pa.array(frontier.steps + header["witness"], _WITNESS_STEP_TYPE)
            upper_indices = np.tile(
                np.arange(len(frontier.steps), len(steps)), (len(nodes), 1)
            )
            indices = np.hstack([np.array(frontier.witnesses, np.int64), upper_indices])
            proof_cols = {
                name: pa.repeat(header[name], len(nodes)).cast(pa.string())
                for name in ("subroot", "root")
            }
            proof_cols["witness"] = lists_from_offsets(
                steps.take(indices.ravel()),
                lengths_to_offsets(np.full(len(nodes), indices.shape[1])),
            )
            yield pa.record_batch(
                dict(zip(nodes.column_names, nodes.columns)) | proof_cols
            )

    def _split(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_slices() -> Iterator[tuple[list, pa.RecordBatch]]:
            for batch in batches:
                keys = np.column_stack(
                    [batch["tree"], batch["position"].to_numpy() // self.size]
                )
                starts = np.flatnonzero(np.diff(keys, axis=0, prepend=-1).any(axis=1))
                yield from (
                    (keys[start].tolist(), batch[start:stop])
                    for start, stop in pairwise([*starts, len(keys)])
                )

        return (
            pa.concat_batches([chunk for _, chunk in group])
            for _, group in groupby(iter_slices(), itemgetter(0))
        )

    def _appended(self, block: pa.RecordBatch) -> MerkleFrontier:
        """Build a block's subtree. A partial last block uses the full height unless it is the tree's only block."""
        tree_size = block["size"][0].as_py()
        frontier = MerkleFrontier(
            self.arity,
            sum(self.arity**level < tree_size for level in range(self.height)),
        )
        for digest in block["node"].to_pylist():
            frontier.append(digest)
        frontier.finish()
        return frontier


def _build_leaves(
    df: DataFrame, leaf: Column, group: str, passthrough_cols: Sequence[Column | str]
) -> DataFrame:
    """Select a nulls-first ``group`` sort key, a ``row`` struct of passthrough columns, and the leaf as ``node``."""
    group_key = F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit(""))
    return df.select(
        group_key.alias("group"),
        F.struct(*passthrough_cols).alias("row"),
        leaf.alias("node"),
    )


def _build_manifest_from_leaves(
    leaves: DataFrame, key: str, hasher: _BlockHasher
) -> DataFrame:
    def combine_subroots(subroots: DataFrame) -> DataFrame:
        subroot_leaves = subroots.select(
            F.lit("").alias("group"), F.struct("tree").alias("row"), "node"
        )
        proofs = _add_witnesses(
            *_place(subroot_leaves, "tree"), hasher, _with_root_columns
        )
        return proofs.selectExpr(
            "row.tree", "0L as position", "node as subroot", "root", "witness"
        )

    proofs = _add_witnesses(
        *_place(materialize(leaves, "leaves"), key), hasher, combine_subroots
    )
    return proofs.select(
        "row.*", F.col("node").alias("leaf"), "subroot", "root", "witness"
    )


def _add_witnesses(
    nodes: DataFrame,
    max_tree_size: int,
    hasher: _BlockHasher,
    finalize_roots: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add ``subroot``, ``root`` and ``witness`` to nodes. ``finalize_roots`` supplies them for each tree's root."""
    digests = nodes.drop("row")
    roots = materialize(
        hasher.gather(digests).mapInArrow(hasher.roots, digests.schema), "block-roots"
    )
    roots = (
        _add_witnesses(roots, -(-max_tree_size // hasher.size), hasher, finalize_roots)
        if max_tree_size > hasher.size
        else finalize_roots(roots)
    )
    headers = roots.selectExpr(
        "tree", f"position * {hasher.size} as position", "subroot", "root", "witness"
    )
    nodes_with_headers = nodes.unionByName(headers, allowMissingColumns=True)
    return hasher.gather(nodes_with_headers).mapInArrow(
        hasher.witnesses, nodes_with_headers.schema.toNullable()
    )


def _place(leaves: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Assign leaves to one tree per ``group``, numbered in order. Return the nodes and the largest tree's size."""
    ranked, _ = with_running_totals(
        leaves.withColumn("weight", F.lit(1)), ["group", F.col("row")[key], "node"]
    )
    ranked = materialize(ranked.select("group", "rank", "node", "row"), "ranked-leaves")
    trees = ranked.groupBy("group").agg(
        F.min("rank").alias("tree"), F.count("*").alias("size")
    )
    nodes = lookup_join(ranked, trees, ["group"], "inner")
    max_tree_size = trees.agg(F.max("size")).first()[0] or 0
    return (
        nodes.selectExpr("tree", "size", "rank - tree as position", "node", "row"),
        max_tree_size,
    )


def _with_root_columns(top: DataFrame) -> DataFrame:
    return top.selectExpr(
        "*",
        "string(null) as subroot",
        "node as root",
        f"cast(array() as {_WITNESS_SCHEMA}) as witness",
    )
