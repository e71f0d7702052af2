"""Near-duplicate detection with MinHash LSH, prefiltered with odd sketches and verified on full shingle sets.

Documents with identical shingle sets form one *node*, and nodes that share a band key form one *bucket*. To avoid
materializing all pairs in a bucket, each member is first compared with the bucket's pivot, which connects nearly every
group. If a bucket still spans several components, the members outside the largest one are then compared with the rest
in tiles of bounded size. Buckets with too many such members are first pruned using each member's count of exclusive
shingles. Every pair in a bucket is therefore compared, already connected, or provably below the similarity threshold.
"""

from __future__ import annotations

import functools
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoloom.llm import corpus
from geoloom.llm.corpus import DOC_KEY_COLUMNS
from geoloom.llm.minhash import MinHash
from geoloom.llm.scratch import Tables, scratch_tables
from geoloom.llm.texts import bounds_of, iter_text_chunks, concat_ranges
from geoloom.operators.components import connected_components
from geoloom.operators.keyed import balanced_join, top_k_per_group
from geoloom.runtime.staging import checkpoint, stage
from geoloom.runtime.tasks import Batches, map_batches

# Maximum shingles per side of a tile, which must fit in one task's memory, and the divisor that gives the minimum size.
TILE_SHINGLES = 1_000_000
_MIN_TILE_DIVISOR = 32

# Per-member overhead of the band keys and sketch in a tile, measured in shingles.
_MEMBER_WEIGHT = 50

_SIGNATURES_SCHEMA = """doc_id bigint, rank bigint, variant bigint, n_shingles bigint, digest binary, bands array<bigint>,
    sketch array<bigint>"""


def near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_shingles: int = TILE_SHINGLES
) -> DataFrame:
    """Return `(doc_id, n_shingles, component_id, kept)` for every row, keeping the smallest id in each component.

    Words are compared after ASCII lowercasing. Null or empty texts have no shingles and match nothing. A text shorter
    than the shingle size forms a single shingle, and long texts are not truncated. Null ids sort last. Rows with a
    duplicate id are each grouped by their own text, and all are marked as kept if that id is the smallest in their
    group. Other columns are ignored, and empty input produces empty output.
    """
    groups = _assign_duplicate_groups(docs, minhash, tile_shingles)
    return groups.selectExpr(
        "doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "doc_id <=> first.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_shingles: int = TILE_SHINGLES
) -> DataFrame:
    """Return one unchanged row per group found by `near_duplicates`, even if the group's smallest id is duplicated."""
    canonical_keys = (
        _assign_duplicate_groups(docs, minhash, tile_shingles)
        .select(*(f"first.{name}" for name in DOC_KEY_COLUMNS))
        .distinct()
    )
    return corpus.join_documents(docs, canonical_keys).select("document.*")


def _assign_duplicate_groups(
    docs: DataFrame, minhash: MinHash, tile_shingles: int
) -> DataFrame:
    """Return each row's `doc_id` and `n_shingles`, with the key and id of its group's canonical row as `first`."""
    texts = corpus.select_text_bytes(docs, corpus.doc_id(), *corpus.build_doc_key())
    row_key = F.struct(*DOC_KEY_COLUMNS, "doc_id")
    with scratch_tables(docs.sparkSession) as tables:
        signatures = tables.store(
            map_batches(
                texts,
                functools.partial(_compute_signatures, minhash=minhash),
                _SIGNATURES_SCHEMA,
            ),
            "signatures",
        )
        nodes = top_k_per_group(
            signatures.filter("n_shingles > 0"), ["digest"], DOC_KEY_COLUMNS, 1, "node"
        )
        nodes = tables.store(
            nodes.withColumn("node", F.monotonically_increasing_id()), "nodes"
        )
        members = _get_bucket_members(nodes, tables)
        shingle_sets = tables.store(
            _compute_shingle_sets(
                docs, nodes.join(members.select("node").distinct(), "node"), minhash
            ),
            "sets",
        )

        components = checkpoint(
            connected_components(_find_pivot_edges(members, shingle_sets, minhash))
        )
        components = _merge_remaining_components(
            members, components, shingle_sets, minhash, tile_shingles
        )

        assignments = nodes.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
        assignments = tables.store(
            assignments.select("digest", "component", row_key.alias("row")), "placed"
        )
        canonical_keys = tables.store(
            assignments.groupBy("component").agg(F.min("row").alias("first")), "least"
        )
        canonical_by_digest = assignments.join(canonical_keys, "component")
        rows = signatures.join(
            canonical_by_digest.select("digest", "first"), "digest", "left"
        )
        return checkpoint(
            rows.select(
                "doc_id", "n_shingles", F.coalesce("first", row_key).alias("first")
            )
        )


def _get_bucket_members(nodes: DataFrame, tables: Tables) -> DataFrame:
    """Return `(bucket, node, pivot, size)` for buckets with more than one node."""
    banded = nodes.select("node", F.explode("bands").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("size")
    )
    candidate_buckets = tables.store(buckets.filter("size > 1"), "buckets")
    return tables.store(
        banded.join(candidate_buckets.hint("merge"), "bucket"), "members"
    )


def _compute_shingle_sets(
    docs: DataFrame, nodes: DataFrame, minhash: MinHash
) -> DataFrame:
    """Recompute the shingle sets for `nodes` only, which is cheaper than storing the sets of all documents."""
    rows = corpus.join_documents(
        docs.select(corpus.doc_id(), corpus.content()), nodes.hint("merge")
    )
    texts = rows.selectExpr(
        "node", "n_shingles", "bands", "sketch", "binary(document.text) AS text"
    )
    schema = "node bigint, n_shingles bigint, bands array<bigint>, sketch array<bigint>, shingles array<bigint>"
    return map_batches(
        texts, functools.partial(_shingle_batches, minhash=minhash), schema
    )


def _find_pivot_edges(
    members: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    def join_both_sides(pairs: DataFrame, column: str) -> DataFrame:
        for side in "ba":
            pairs = pairs.join(
                shingle_sets.selectExpr(
                    f"node AS {side}", f"{column} AS of_{side}"
                ).hint("merge"),
                side,
            )
        return pairs

    pairs = (
        members.filter("node != pivot").selectExpr("pivot AS a", "node AS b").distinct()
    )
    hamming_distance = " + ".join(
        f"bit_count(of_a[{word}] ^ of_b[{word}])"
        for word in range(minhash.sketch_words)
    )
    candidates = (
        join_both_sides(pairs, "sketch")
        .filter(f"{hamming_distance} <= {minhash.most_odd_bits}")
        .select("a", "b")
    )
    intersection_size = F.explode(
        F.array(F.size(F.array_intersect("of_a", "of_b")).cast("bigint"))
    ).alias("shared")
    compared = join_both_sides(candidates, "shingles").select(
        "a", "b", intersection_size, F.expr("size(of_a) + size(of_b) AS sizes")
    )
    return compared.filter(minhash.is_near(F.col("shared"), F.col("sizes"))).select(
        "a", "b"
    )


def _merge_remaining_components(
    members: DataFrame,
    components: DataFrame,
    shingle_sets: DataFrame,
    minhash: MinHash,
    tile_shingles: int,
) -> DataFrame:
    """Merge the `components` left after the pivot pass so that all near-duplicates sharing a bucket are connected."""
    remaining = _get_weighted_members(
        members.filter("size > 2"), components, shingle_sets
    )
    tile_plan = stage(
        _plan_bucket_tiles(remaining, tile_shingles), widest=F.max("outer_slices")
    )
    if (tile_plan.metrics["widest"] or 0) > 1:
        candidates = checkpoint(
            _filter_candidate_members(
                remaining.join(tile_plan.frame, "bucket", "semi"), shingle_sets, minhash
            )
        )
        components = _merge_components_by_edges(
            components, _find_pivot_edges(candidates, shingle_sets, minhash)
        )
        remaining = _get_weighted_members(candidates, components, shingle_sets)
        tile_plan = stage(_plan_bucket_tiles(remaining, tile_shingles))
    return _merge_components_by_edges(
        components,
        _find_tile_edges(
            remaining.join(tile_plan.frame, "bucket"), shingle_sets, minhash
        ),
    )


def _merge_components_by_edges(components: DataFrame, edges: DataFrame) -> DataFrame:
    staged = stage(edges)
    return (
        checkpoint(connected_components(components.toDF("a", "b").union(staged.frame)))
        if staged.rows
        else components
    )


def _get_weighted_members(
    members: DataFrame, components: DataFrame, shingle_sets: DataFrame
) -> DataFrame:
    """Return `(bucket, node, component, weight)`, excluding pivots, which were already compared with every member."""
    non_pivots = members.filter("node != pivot").join(components, "node", "left")
    non_pivots = non_pivots.join(
        shingle_sets.selectExpr("node", f"n_shingles + {_MEMBER_WEIGHT} AS weight"),
        "node",
    )
    return checkpoint(
        non_pivots.selectExpr(
            "bucket", "node", "coalesce(component, node) AS component", "weight"
        )
    )


def _find_tile_edges(
    members: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    # Tile (i, j) compares slice i of the outer (non-core) members with slice j of all members.
    outer_tiles = "transform(sequence(0, slices - 1), j -> (pmod(xxhash64(node), outer_slices) AS i, j, true AS outer))"
    member_tiles = "transform(sequence(0, outer_slices - 1), i -> (i, pmod(xxhash64(node), slices) AS j, false AS outer))"
    tiles_expr = f"inline(IF(component = core, {member_tiles}, concat({member_tiles}, {outer_tiles}))) AS (i, j, outer)"
    assignments = members.selectExpr("bucket", "node", "component", "core", tiles_expr)
    tiles = assignments.join(shingle_sets.hint("merge"), "node").groupBy(
        "bucket", "i", "j"
    )
    return tiles.applyInArrow(
        lambda tile: _compute_edges_in_tile(tile, minhash), "a bigint, b bigint"
    )


def _plan_bucket_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Return each multi-component bucket's largest component (`core`) and slice counts for all and non-core members.

    Tiles are roughly square, so a large core with few non-core members is spread across many small tasks.
    """
    component_weights = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    outer_weight = F.sum("weight") - F.max("weight")
    slice_size = F.least(
        F.greatest(outer_weight, F.lit(tile_shingles // _MIN_TILE_DIVISOR + 1)),
        F.lit(tile_shingles),
    )
    buckets = component_weights.groupBy("bucket").agg(
        F.max_by("component", "weight").alias("core"),
        F.ceil(F.sum("weight") / slice_size).alias("slices"),
        F.ceil(outer_weight / tile_shingles).alias("outer_slices"),
    )
    return buckets.filter("outer_slices > 0")


def _filter_candidate_members(
    members: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return `(bucket, node, pivot)` for members that may have a near-duplicate in another component of their bucket.

    A node's exclusive shingles (`own`) appear in no other component. For nodes in different components, they count
    toward the union but never the intersection. The member with the fewest exclusive shingles therefore gives an upper
    bound on Jaccard similarity and becomes the new pivot. Members whose bound is below the threshold are pruned.

    This handles very large buckets of distinct texts generated from the same template in linear time.
    """
    nodes = members.select("node", "component").distinct()
    node_shingles = shingle_sets.join(nodes, "node").select(
        "node", "component", "n_shingles", F.explode("shingles").alias("shingle")
    )
    is_common = (F.min("component") < F.max("component")).alias("is_common")
    common_shingles = stage(
        node_shingles.groupBy("shingle")
        .agg(is_common)
        .filter("is_common")
        .select("shingle")
    )
    counts = (
        balanced_join(node_shingles, common_shingles, ["shingle"], "semi")
        .groupBy("node", "n_shingles")
        .count()
    )
    counts = counts.selectExpr("node", "count AS common", "n_shingles - count AS own")
    member_counts = checkpoint(members.select("bucket", "node").join(counts, "node"))

    pivots = stage(
        member_counts.groupBy("bucket").agg(
            F.min(F.struct("own", "node")).alias("best")
        )
    )
    is_candidate = minhash.is_near(
        F.col("common"), F.expr("2 * common + own + best.own")
    )
    candidates = balanced_join(member_counts, pivots, ["bucket"]).filter(is_candidate)
    return candidates.selectExpr("bucket", "node", "best.node AS pivot")


def _compute_signatures(batches: Batches, minhash: MinHash) -> Batches:
    for rows, texts in iter_text_chunks(batches):
        shingles, bounds = minhash.shingles(texts)
        samples = minhash.sample(shingles, bounds)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end].tobytes())
            for start, end in pairwise(bounds)
        ]
        yield pa.record_batch(
            {
                **{name: rows[name] for name in ("doc_id", *DOC_KEY_COLUMNS)},
                "n_shingles": np.diff(bounds),
                "digest": pa.array(digests, pa.binary()),
                "bands": _matrix_to_list_array(minhash.band_keys(samples)),
                "sketch": _matrix_to_list_array(minhash.odd_sketches(samples)),
            }
        )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1]).cast(
        pa.list_(pa.int64())
    )


def _shingle_batches(batches: Batches, minhash: MinHash) -> Batches:
    for rows, texts in iter_text_chunks(batches):
        shingles, bounds = minhash.shingles(texts)
        shingle_sets = pa.ListArray.from_arrays(
            bounds.astype(np.int32), shingles.view(np.int64)
        )
        yield rows.drop_columns("text").append_column("shingles", shingle_sets)


def _compute_edges_in_tile(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Return edges that connect components in a tile. Pairs sharing an earlier band are left to that band's bucket."""
    nodes, is_outer, sizes = (
        tile[name].to_numpy() for name in ("node", "outer", "n_shingles")
    )
    bands, sketches, shingles = (
        tile[name].combine_chunks().flatten().to_numpy().view(np.uint64)
        for name in ("bands", "sketch", "shingles")
    )
    bands = bands.reshape(len(tile), -1)
    sketches = sketches.reshape(len(tile), -1)
    bounds = bounds_of(sizes)
    earlier_bands = bands[
        :, : bands[0].view(np.int64).tolist().index(tile["bucket"][0].as_py())
    ]
    components = tile["component"].to_numpy().copy()
    max_hamming_distance = minhash.most_odd_bits
    in_core = components == tile["core"][0].as_py()

    edges = []
    for i in np.flatnonzero(is_outer):
        candidates = np.flatnonzero(
            ~is_outer & (components != components[i]) & (in_core | (nodes > nodes[i]))
        )
        candidates = candidates[
            np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(axis=1)
            <= max_hamming_distance
        ]
        candidates = candidates[
            (earlier_bands[candidates] != earlier_bands[i]).all(axis=1)
        ]
        if not len(candidates):
            continue
        node_shingles = shingles[bounds[i] : bounds[i + 1]]
        candidate_shingles = shingles[
            concat_ranges(bounds[candidates], sizes[candidates])
        ]
        is_shared = (
            node_shingles.take(
                np.searchsorted(node_shingles, candidate_shingles), mode="clip"
            )
            == candidate_shingles
        )
        intersection_sizes = np.diff(bounds_of(is_shared)[bounds_of(sizes[candidates])])
        matches = candidates[
            minhash.is_near(intersection_sizes, sizes[candidates] + sizes[i])
        ]
        matched_components, first_indices = np.unique(
            components[matches], return_index=True
        )
        edges += [(nodes[i], neighbor) for neighbor in nodes[matches[first_indices]]]
        components[np.isin(components, matched_components)] = components[i]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])
