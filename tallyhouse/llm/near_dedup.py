"""Cluster near-duplicate documents using circulant MinHash and exact Jaccard similarity.

1. Compute one signature per document. Documents with identical shingle sets are treated as one in
   later steps.
2. Documents that share an LSH bucket are candidates. Assign each to the *tile* (a bounded
   comparison group) of the central document it shares the most buckets with. A task compares the
   full shingle sets in a tile and returns a spanning forest. Oversized groups are split across
   tiles with the central document replicated to each, so work grows linearly with the number of
   near duplicates.
3. A bucket is *unresolved* if its members neither shared a tile nor were found to be connected.
   Hash-partition those documents into blocks, and compare each pair of blocks in a tile unless they
   are known to be connected. No bucket is skipped or capped, and candidate document pairs are never
   materialized.
4. Merge the spanning forests into connected components.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    concat,
    count,
    desc,
    every,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import quoted
from tallyhouse.llm.batches import (
    to_list_array,
    iter_key_runs,
    release_memory,
    slice_by_text_size,
    rebatch_by_group,
)
from tallyhouse.llm.minhash import (
    CirculantMinHash,
    compute_band_keys,
    compute_num_bands,
    label_connected_components,
    build_jaccard_adjacency,
)
from tallyhouse.llm.words import build_shingle_sets
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import stored

BAND_ROWS = 5

# Target text size per block. The minimum weight per document limits a block to about 512 documents.
BLOCK_BYTES = 2 << 20
MIN_TEXT_BYTES = 4 << 10

SIGNATURE_SCHEMA = (
    "doc_id long, weight long, n_shingles long, fingerprint binary, buckets array<long>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose word shingles have Jaccard similarity >= ``percent``%.

    ``miss_chance`` bounds the probability that a pair exactly at the threshold shares no band and
    may be missed. It drops sharply for more similar pairs. There are no false positives.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_chance: float = 5e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_chance < 1
        ):
            raise ValueError(f"{self} cannot be met.")

    @property
    def bands(self) -> int:
        return compute_num_bands(self.percent / 100, BAND_ROWS, self.miss_chance)


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Text is split on ASCII whitespace, with A-Z lowercased. Text shorter than one shingle becomes a
    single shingle; null or blank text has no shingles and never matches. ``component_id`` is the
    smallest ``doc_id`` in the connected component, and ``kept`` flags that document. Rows with the
    same ID are treated as one document, which can match through any of its texts. Rows with a null
    ID never match and are kept with a null component. Other columns are ignored.
    """
    texts = docs.selectExpr(
        "BIGINT(doc_id) AS doc_id", f"STRING({quoted(text)}) AS text"
    )
    signatures = stored(_compute_signatures(texts, similarity))
    eligible = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    exact_groups = eligible.groupBy("fingerprint").agg(
        F.min("doc_id").alias("twin"), _has_multiple_values("doc_id")
    )
    with_canonical_id = lookup_join(
        eligible, exact_groups.filter("differ").drop("differ"), ["fingerprint"], "left"
    )

    members = _find_bucket_members(
        with_canonical_id.filter("twin IS NULL OR twin = doc_id")
    )
    assignments = _assign_primary_tiles(members)
    candidate_ids = assignments.filter("NOT guest").select("doc_id")
    candidates = stored(
        lookup_join(texts, candidate_ids, ["doc_id"], "semi").distinct()
    )
    primary_edges = stored(_verify(assignments, candidates, similarity))
    cross_tile_edges = _verify(
        _assign_unresolved_tiles(
            stored(_find_unresolved_bucket_parts(members, primary_edges))
        ),
        candidates,
        similarity,
    )

    edges = (
        primary_edges.union(cross_tile_edges)
        .select("node", "root")
        .union(with_canonical_id.select("doc_id", "twin"))
    )
    components = connected_components(edges).withColumnRenamed("node", "doc_id")
    return lookup_join(
        signatures.select("doc_id", "n_shingles"), components, ["doc_id"], "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "component IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    text: str = "text",
) -> DataFrame:
    """Return the unmodified rows of ``docs`` that ``find_near_duplicate_groups`` flags as kept.

    Rows with the same ID and the same non-blank text are deduplicated to one arbitrary row.
    """
    groups = find_near_duplicate_groups(docs, similarity, text=text).filter(
        "n_shingles > 0"
    )
    repeated_flag = f"_repeated_{uuid.uuid4().hex}"
    id_stats = groups.groupBy("doc_id").agg(
        every("kept").alias(repeated_flag), count("*").alias("n")
    )
    duplicate_ids = id_stats.filter(~col(repeated_flag) | (col("n") > 1)).drop("n")
    flagged = lookup_join(docs, duplicate_ids, ["doc_id"], "left")
    deduplicated = flagged.filter(repeated_flag).dropDuplicates(["doc_id", text])
    return (
        flagged.filter(col(repeated_flag).isNull())
        .union(deduplicated)
        .select(*map(quoted, docs.columns))
    )


def _has_multiple_values(*columns: str) -> Column:
    """Return an aggregate that is true if every given column has multiple values in the group."""
    return expr(" AND ".join(f"min({name}) < max({name})" for name in columns)).alias(
        "differ"
    )


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = None
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in slice_by_text_size(batch["text"])
        ):
            hasher = hasher or CirculantMinHash(similarity.bands * BAND_ROWS)
            shingle_sets = build_shingle_sets(chunk["text"], similarity.shingle_words)
            keys = compute_band_keys(hasher.signatures(shingle_sets), BAND_ROWS)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "weight": chunk["weight"],
                    "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                    "fingerprint": pa.array(
                        map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                    ),
                    "buckets": to_list_array(
                        keys.ravel(),
                        np.arange(len(shingle_sets) + 1) * similarity.bands,
                    ),
                }
            )
        release_memory()

    weight = greatest(octet_length("text"), lit(MIN_TEXT_BYTES)).cast("long")
    return texts.withColumn("weight", weight).mapInArrow(hash_batches, SIGNATURE_SCHEMA)


def _find_bucket_members(signatures: DataFrame) -> DataFrame:
    """Return each ``doc_id`` and ``weight`` per shared ``bucket``, with the bucket's ``centre``.

    The centre is the member whose shared buckets have the largest total size. Among edited copies,
    it is the closest to their common source and so the most likely to match the others.
    """
    entries = signatures.select("doc_id", "weight", explode("buckets").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().filter("count > 1")
    centrality = F.sum("count").over(Window.partitionBy("doc_id")).alias("company")
    members = stored(
        lookup_join(entries, shared_buckets, ["bucket"]).select(
            *entries.columns, centrality
        )
    )
    centres = members.groupBy("bucket").agg(
        F.max(struct("company", "doc_id")).alias("centre")
    )
    return stored(lookup_join(members.drop("company"), centres, ["bucket"]))


def _assign_blocks(rows: DataFrame, group_key: str) -> DataFrame:
    """Hash-partition each group into ``blocks`` blocks of bounded weight and add a ``block`` ID."""
    num_blocks = ceil(F.sum("weight") / BLOCK_BYTES).alias("blocks")
    oversized_groups = rows.groupBy(group_key).agg(num_blocks).filter("blocks > 1")
    with_block_count = lookup_join(rows, oversized_groups, [group_key], "left").fillna(
        {"blocks": 1}
    )
    return with_block_count.withColumn(
        "block", xxhash64(group_key, pmod(xxhash64("doc_id"), "blocks"))
    )


def _assign_primary_tiles(members: DataFrame) -> DataFrame:
    """Assign each candidate to one tile and replicate a split group's centre to all its tiles."""
    centre_counts = (
        members.repartition("doc_id").groupBy("doc_id", "weight", "centre").count()
    )
    best_centres = centre_counts.groupBy("doc_id").agg(
        F.max("weight").alias("weight"),
        F.max(struct("count", "centre"))["centre"]["doc_id"].alias("centre"),
    )
    assignments = _assign_blocks(stored(best_centres), "centre").selectExpr(
        "block AS tile",
        "doc_id",
        "IF(blocks > 1, centre, NULL) AS anchor",
        "false AS guest",
    )
    replicas = assignments.filter("anchor IS NOT NULL").selectExpr(
        "tile", "anchor", "anchor", "true"
    )
    return assignments.union(replicas.distinct()).withColumn("node", col("doc_id"))


def _find_unresolved_bucket_parts(
    members: DataFrame, primary_edges: DataFrame
) -> DataFrame:
    """Collect ``docs`` per unresolved ``bucket`` and ``block``, with any common root as ``sole``.

    Documents connected to the centre of a large group get dedicated blocks. In each bucket, the
    blocks of one such group are flagged ``settled``: they need no comparison with each other,
    regardless of how many there are.
    """
    with_roots = lookup_join(
        members, primary_edges.withColumnRenamed("node", "doc_id"), ["doc_id"]
    )
    main_root = F.max(when(col("anchored"), col("root"))).alias("main_root")
    unresolved_buckets = (
        with_roots.groupBy("bucket")
        .agg(_has_multiple_values("tile", "root"), main_root)
        .filter("differ")
    )
    doc_window = Window.partitionBy("doc_id")
    top_centre_id = F.max("centre").over(doc_window)["doc_id"]
    group_key = xxhash64(
        when(col("anchored"), col("root")).otherwise(top_centre_id), "anchored"
    )
    weight_per_bucket = ceil(col("weight") / count("*").over(doc_window))
    unresolved_members = lookup_join(with_roots, unresolved_buckets, ["bucket"]).select(
        "bucket",
        "doc_id",
        "root",
        "main_root",
        group_key.alias("side"),
        weight_per_bucket.alias("weight"),
    )
    bucket_parts = _assign_blocks(stored(unresolved_members), "side").groupBy(
        "bucket", "block"
    )
    return bucket_parts.agg(
        expr("IF(min(root) = max(root), min(root), NULL) AS sole"),
        expr("every(root <=> main_root) AS settled"),
        collect_set(struct("doc_id", "root")).alias("docs"),
    )


def _assign_unresolved_tiles(bucket_parts: DataFrame) -> DataFrame:
    """Assign a common tile to any two members of an unresolved bucket not known to be connected."""
    other_parts = bucket_parts.toDF(
        "bucket", "other", "other_sole", "other_settled", "other_docs"
    )
    needs_comparison = (
        "(other_settled OR block <= other) AND coalesce(sole != other_sole, true)"
    )
    block_pairs = (
        bucket_parts.filter("NOT settled")
        .join(other_parts, "bucket")
        .filter(needs_comparison)
    )
    tile = xxhash64(least("block", "other"), greatest("block", "other")).alias("tile")
    assignments = block_pairs.select(
        tile, inline(concat("docs", "other_docs"))
    ).distinct()
    return assignments.selectExpr(
        "tile", "doc_id", "BIGINT(NULL) anchor", "false guest", "root node"
    )


def _verify(
    assignments: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare full shingle sets within each ``tile`` and return the ``root`` of each ``node``.

    Each assigned document represents its node. Nodes connected to the tile's ``anchor`` use it as
    their root and are flagged ``anchored``; all others use the smallest node in their component.
    Replicated (``guest``) rows are excluded from the output.
    """

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "tile"):
            shingle_sets = build_shingle_sets(batch["text"], similarity.shingle_words)
            tiles = batch["tile"].to_numpy()
            nodes = batch["node"].to_numpy()
            root_indices = np.arange(len(batch))
            for start, stop in iter_key_runs(tiles):
                tile_nodes = nodes[start:stop]
                adjacency = build_jaccard_adjacency(
                    shingle_sets[start:stop], similarity.percent
                ) | (tile_nodes[:, None] == tile_nodes)
                root_indices[start:stop] = start + label_connected_components(adjacency)
            edges = batch.select(["tile", "node"])
            edges = edges.append_column("root", batch["node"].take(root_indices))
            edges = edges.append_column("anchored", batch["leads"].take(root_indices))
            is_first_occurrence = np.append(
                True, (nodes[1:] != nodes[:-1]) | (tiles[1:] != tiles[:-1])
            )
            yield edges.filter(
                is_first_occurrence & ~batch["guest"].to_numpy(zero_copy_only=False)
            )
        release_memory()

    with_text = assignments.hint("shuffle_hash").join(texts, "doc_id")
    rows = with_text.selectExpr(
        "tile", "node", "node <=> anchor AS leads", "guest", "text"
    )
    sort_keys = "tile", desc("leads"), "node", "guest"
    sorted_rows = rows.repartition("tile").sortWithinPartitions(*sort_keys)
    return sorted_rows.mapInArrow(
        verify_batches, "tile long, node long, root long, anchored boolean"
    )
