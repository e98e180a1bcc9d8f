"""Exact Jaccard similarity self-join on word shingles, using partition-based filtering.

1. Deduplicate identical shingle sets and partition each set into segments for its size bands. A set
   with enough unique segments has a zero-cost probe allocation, so it has no match and is pruned.
2. Index the remaining sets by their segments and each segment's one-deletion neighbours. Index
   counts give the cost of each probe, and each set selects the cheapest sufficient probes.
3. Verify candidates against the actual shingles, without materialising pairs. Each set is compared
   with a hub from its buckets, which resolves a large cluster of near-duplicates in linear time.
   Groups that probe each other's buckets and are not yet known to be connected are compared in
   bounded-size tiles, and each tile emits only a spanning forest of its edges.
4. Compute the connected components of the edges to get the clusters.

Bucket sizes are not capped. For texts that share most segments but fall below the threshold, the
number of tiles is quadratic in their total size; the tiles are distributed across executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from hamsift.llm.batches import select_id_and_bytes, map_chunks, flat_map_rows
from hamsift.llm.components import connected_components, find_component_roots
from hamsift.llm.shingles import Band, Shingling, allocate_probe_depths
from hamsift.llm.tables import join_to_texts, exclude_ids
from hamsift.operators.joins import row_count, salted_join
from hamsift.storage import stage, temporary_tables

PersistFn = Callable[[DataFrame], DataFrame]

# A tile compares two blocks. These are the approximate byte and text count limits per block.
BLOCK_BYTES = 1 << 20
BLOCK_TEXTS = 1024

_BAND_SCHEMA = "struct<band int, segments int, needed int>"


def _profile_shingle_set(
    shingling: Shingling, doc_id: int, text: bytes
) -> Iterator[tuple]:
    hashes = shingling.hashes(text)
    yield doc_id, len(hashes), xxh3_128_digest(hashes.tobytes()), shingling.bands(
        len(hashes)
    )


def _segment_keys(shingling: Shingling, doc_id: int, text: bytes) -> Iterator[tuple]:
    hashes = shingling.hashes(text)
    for band in shingling.bands(len(hashes)):
        yield doc_id, band.band, shingling.segment_keys(hashes, band)


def _find_candidate_bands(
    texts: DataFrame, shingle_sets: DataFrame, shingling: Shingling
) -> DataFrame:
    """Return the sets that may have a match, along with their candidate ``bands``."""
    keys = flat_map_rows(
        texts,
        partial(_segment_keys, shingling),
        "doc_id long, band int, keys array<long>",
    )
    # A segment is unique to a set if its row count equals the set's row count.
    unique_segments = (
        keys.select("doc_id", "band", F.explode("keys").alias("key"))
        .groupBy("key")
        .agg(F.min("doc_id").alias("doc_id"), F.min("band").alias("band"), row_count())
        .groupBy("doc_id", "band", "n_rows")
        .agg(F.count("*").alias("own"))
    )
    return (
        shingle_sets.select("doc_id", "n_rows", F.inline("bands"))
        .join(unique_segments, ["doc_id", "band", "n_rows"], "left")
        .filter(F.coalesce("own", F.lit(0)) < F.col("needed"))
        .groupBy("doc_id", F.col("n_rows").alias("copies"))
        .agg(F.collect_list(F.struct(*Band._fields)).alias("bands"))
    )


def _index_entries(
    shingling: Shingling, doc_id: int, text: bytes, bands: list
) -> Iterator[tuple]:
    """Yield each band's whole-segment keys, followed by their one-deletion neighbour keys."""
    hashes = shingling.hashes(text)
    for band in (Band(**fields) for fields in bands):
        whole_keys = shingling.segment_keys(hashes, band)
        segment_ids = shingling.segments_of(hashes, band)
        keys = np.concatenate(
            [whole_keys, whole_keys[segment_ids] - hashes.view(np.int64)]
        )
        segments = np.concatenate(
            [np.arange(band.segments, dtype=np.int32), segment_ids]
        )
        yield doc_id, *band, keys, segments, np.arange(len(keys)) < band.segments


def _select_probes(piece: pa.RecordBatch) -> list:
    """Return the buckets each set probes and is indexed in, omitting sets that need no probes.

    The bucket id is the key for a whole segment, or its bitwise complement for a deletion neighbour.
    """
    fields = [field.to_numpy(False) for field in piece["entries"].flatten().flatten()]
    ends = np.cumsum(piece["entries"].value_lengths().to_numpy())
    shingle_sets = zip(
        *(piece[name].to_pylist() for name in ("doc_id", "segments", "needed"))
    )
    rows = []
    for (doc_id, segments, needed), start, end in zip(shingle_sets, [0, *ends], ends):
        key, segment, is_whole, n_whole, n_rows = (field[start:end] for field in fields)
        n_exact = (n_whole - 1) * is_whole
        n_near = np.where(is_whole, n_rows - n_whole, n_whole)
        costs = np.bincount(segment, n_exact, segments), np.bincount(
            segment, n_near, segments
        )
        depth = allocate_probe_depths(*costs, needed)[segment]
        buckets = np.where(is_whole, key, ~key)
        probes = np.r_[
            buckets[(depth > 0) & (n_exact > 0)], ~buckets[(depth > 1) & (n_near > 0)]
        ]
        if len(probes):
            rows.append((doc_id, probes, buckets))
    return list(zip(*rows))


def _allocate_probes(
    candidates: DataFrame, shingling: Shingling, persist: PersistFn
) -> DataFrame:
    """Return ``doc_id``, ``probes`` and ``holders`` for each band in which a set has candidates."""
    with temporary_tables(candidates.sparkSession) as persist_temp:
        index = flat_map_rows(
            candidates.select("doc_id", "text", "bands"),
            partial(_index_entries, shingling),
            "doc_id long, band int, segments int, needed int, "
            "key array<long>, segment array<int>, whole array<boolean>",
        )
        entries = persist_temp(index).select(
            "doc_id", *Band._fields, F.inline(F.arrays_zip("key", "segment", "whole"))
        )
        counts = entries.groupBy("key").agg(
            F.count_if("whole").alias("n_whole"), row_count()
        )
        shared_keys = persist_temp(counts.filter("n_whole > 0 AND n_rows > 1"))
        entry = F.struct("key", "segment", "whole", "n_whole", "n_rows")
        entries_by_set = (
            salted_join(entries, shared_keys, ["key"])
            .repartition("doc_id")
            .groupBy("doc_id", *Band._fields)
            .agg(F.collect_list(entry).alias("entries"))
        )
        schema = "doc_id long, probes array<long>, holders array<long>"
        return persist(map_chunks(entries_by_set, _select_probes, schema))


def _drawn(column: str) -> Column:
    """Select the id with the minimum hash, so overlapping groups tend to select the same id."""
    return F.min_by(column, F.xxhash64(column))


def _group_by_hub(
    candidates: DataFrame, hubs: DataFrame, shingling: Shingling, persist: PersistFn
) -> DataFrame:
    """Return ``doc_id``, ``hub`` and ``settled``, which is true if the set is or matches its hub."""
    hub_texts = hubs.groupBy("hub").agg(row_count())
    hub_texts = hub_texts.join(
        candidates.selectExpr("doc_id AS hub", "text AS hub_text"), "hub"
    )
    with_hub_text = salted_join(
        candidates.join(hubs, "doc_id"), persist(hub_texts), ["hub"]
    )

    def compare_with_hub(
        doc_id: int, hub: int, text: bytes, hub_text: bytes
    ) -> Iterator[tuple]:
        yield doc_id, hub, doc_id == hub or shingling.linked(text, hub_text)

    pairs = with_hub_text.select("doc_id", "hub", "text", "hub_text")
    return flat_map_rows(
        pairs, compare_with_hub, "doc_id long, hub long, settled boolean"
    )


def _find_candidate_group_pairs(
    probes: DataFrame, groups: DataFrame, buckets: DataFrame
) -> DataFrame:
    """Return the (``group``, ``other``) pairs that may share an edge not already implied."""
    with_group = probes.join(groups, "doc_id")
    probe_side = with_group.select(
        F.explode("probes").alias("bucket"), "group"
    ).distinct()
    index_side = with_group.select(
        F.explode("holders").alias("bucket"), F.col("group").alias("other")
    )
    matches = salted_join(
        index_side.distinct(), probe_side, ["bucket"], spread_by="other", sizes=buckets
    )
    # Each set's probes find all its matches, so a true edge appears in both directions.
    group, other = F.col("group"), F.col("other")
    mutual_pairs = (
        matches.groupBy(
            F.least(group, other).alias("low"), F.greatest(group, other).alias("high")
        )
        .agg((F.max(group <= other) & F.max(group >= other)).alias("mutual"))
        .filter("mutual AND NOT (low = high AND low.settled)")
    )
    forward = F.struct(F.col("low").alias("group"), F.col("high").alias("other"))
    reverse = F.struct(F.col("high").alias("group"), F.col("low").alias("other"))
    return mutual_pairs.select(F.inline(F.array_distinct(F.array(forward, reverse))))


def _compute_tile_edges(
    members: DataFrame, group_pairs: DataFrame, shingling: Shingling, persist: PersistFn
) -> DataFrame:
    """Return each matched set's edge count and component root (minimum id) within each tile."""
    weight = F.greatest(F.length("text") / BLOCK_BYTES, F.lit(1 / BLOCK_TEXTS))
    sizes = persist(
        members.groupBy("group").agg(F.ceil(F.sum(weight)).alias("blocks"), row_count())
    )
    other_sizes = sizes.select(
        F.col("group").alias("other"), F.col("blocks").alias("other_blocks")
    )
    group_pairs = persist(group_pairs.join(other_sizes, "other").join(sizes, "group"))
    replicated = salted_join(members, group_pairs, ["group"], sizes=sizes).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1))
    )
    doc_block = F.struct(
        "group", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).alias("block")
    )
    other_block = F.struct(F.col("other").alias("group"), "block")
    tiles = replicated.select(
        F.least(doc_block, other_block).alias("low"),
        F.greatest(doc_block, other_block).alias("high"),
        (doc_block <= other_block).alias("is_row"),
        (doc_block >= other_block).alias("is_column"),
        "doc_id",
        "copies",
        "text",
    )

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        ids = tile["doc_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        rows, columns = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("is_row", "is_column")
        )
        adjacency = shingling.link_matrix(tile["text"].to_pylist(), rows, columns)
        n_links = np.zeros(len(ids), np.int64)
        n_links[rows], n_links[columns] = (
            adjacency @ copies[columns],
            copies[rows] @ adjacency,
        )
        left, right = np.nonzero(adjacency)
        roots = find_component_roots(len(ids), rows[left], columns[right])
        return pa.table({"doc_id": ids, "root": ids[roots], "n_links": n_links}).filter(
            n_links > 0
        )

    schema = "doc_id long, root long, n_links long"
    return tiles.groupBy("low", "high").applyInArrow(build_spanning_forest, schema)


def _find_verified_edges(
    candidates: DataFrame,
    probes: DataFrame,
    shingling: Shingling,
    count_links: bool,
    persist: PersistFn,
) -> DataFrame:
    """Return edges from ``doc_id`` to ``root`` that connect all matching sets."""
    doc_buckets = probes.select(
        "doc_id", F.explode(F.concat("probes", "holders")).alias("bucket")
    )
    buckets = persist(
        doc_buckets.groupBy("bucket").agg(_drawn("doc_id").alias("hub"), row_count())
    )
    probed_buckets = probes.select("doc_id", F.explode("probes").alias("bucket"))
    candidate_hubs = salted_join(probed_buckets, buckets, ["bucket"])
    hubs = persist(candidate_hubs.groupBy("doc_id").agg(_drawn("hub").alias("hub")))
    if count_links:
        assignments = hubs.withColumn("settled", F.lit(False))
    else:
        assignments = persist(_group_by_hub(candidates, hubs, shingling, persist))
    groups = assignments.select("doc_id", F.struct("hub", "settled").alias("group"))
    group_pairs = _find_candidate_group_pairs(probes, groups, buckets)
    tile_edges = _compute_tile_edges(
        candidates.join(groups, "doc_id"), group_pairs, shingling, persist
    )
    return persist(tile_edges).union(
        assignments.filter("settled").select("doc_id", "hub", F.lit(0))
    )


def cluster_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, count_links: bool = False
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its cluster's minimum id).

    Text is tokenised on ASCII whitespace, with A-Z lowercased. A text with fewer than ``words``
    words is a single shingle. Documents are linked if the Jaccard similarity of their shingle sets
    is at least ``threshold``, and clusters are the transitive closure of those links. Null, empty
    and blank texts have no shingles and no links. Rows with a null id are never linked. Duplicate
    rows count as copies. Long texts are not truncated, other columns are ignored, and empty input
    produces empty output.

    ``count_links`` adds ``n_links``, the number of other rows directly linked to each row. This
    disables the hub optimisation, so all candidates are compared in tiles.
    """
    shingling = Shingling(words, threshold)
    texts = select_id_and_bytes(docs)
    schema = f"doc_id long, n_shingles long, digest binary, bands array<{_BAND_SCHEMA}>"
    is_comparable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    with temporary_tables(docs.sparkSession) as persist:
        profiles = stage(
            flat_map_rows(texts, partial(_profile_shingle_set, shingling), schema)
        )
        shingle_sets = persist(
            profiles.filter(is_comparable)
            .groupBy("digest", "bands")
            .agg(F.min("doc_id").alias("doc_id"), row_count())
        )
        candidate_bands = persist(
            _find_candidate_bands(
                texts.filter("doc_id IS NOT NULL"), shingle_sets, shingling
            )
        )
        candidates = persist(
            join_to_texts(texts, candidate_bands, "inner").dropDuplicates(["doc_id"])
        )
        probes = _allocate_probes(candidates, shingling, persist)
        edges = _find_verified_edges(
            candidates, probes, shingling, count_links, persist
        )
        components = connected_components(edges.select("doc_id", "root")).toDF(
            "doc_id", "least"
        )
        clusters = shingle_sets.join(components, "doc_id", "left")
        cluster_columns = {"component_id": F.coalesce("least", "doc_id")}
        singleton_columns = {"component_id": F.col("doc_id")}
        if count_links:
            link_counts = edges.groupBy("doc_id").agg(
                F.sum("n_links").alias("to_others")
            )
            clusters = clusters.join(link_counts, "doc_id", "left")
            cluster_columns["n_links"] = (
                F.coalesce("to_others", F.lit(0)) + F.col("n_rows") - 1
            )
            singleton_columns["n_links"] = F.lit(0)
        clusters = stage(
            clusters.withColumns(cluster_columns).select(
                "digest", "n_rows", *cluster_columns
            )
        )

    columns = ["doc_id", "n_shingles", *cluster_columns]
    members = salted_join(profiles.filter(is_comparable), clusters, ["digest"]).select(
        columns
    )
    return members.union(
        profiles.filter(~is_comparable).withColumns(singleton_columns).select(columns)
    )


def remove_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the rows with the minimum id in each near-duplicate cluster, preserving all columns."""
    clusters = cluster_near_duplicates(docs, words, threshold)
    return exclude_ids(docs, clusters.filter("doc_id != component_id"))
