"""Group near-duplicate documents using circulant MinHash, LSH and exact Jaccard verification.

Documents that share a signature band are candidates. No candidate is skipped, but the pairs in
a bucket are never materialised:

1. Deduplicate documents with identical shingle sets.
2. Compare each candidate with the most central document of its buckets and a bounded block of
   other candidates. This connects a group of near duplicates of any size in linear work.
3. Process buckets that still span several components in bounded tiles, skipping pairs within
   the largest component and buckets that were fully compared in step 2.
4. Process oversized buckets last, after pruning documents that provably have no match in them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.llm.arrays import rebatch_by_text_size
from cardlens.llm.components import connected_components
from cardlens.llm.frames import prepare_for_arrow, checkpoint_table, text_or_empty
from cardlens.llm.shingles import (
    band_keys,
    min_reachable_labels,
    intersection_and_union_sizes,
    shingle_sets,
    minhash_signature,
)
from cardlens.operators.skew import skew_aware_join, split_by_hot_keys

# Approximate limits on the number of shingles and documents per block.
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 1 << 19, 512

_SKETCH = "doc_id bigint, n_shingles bigint, fingerprint string, bands array<bigint>"
_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    A pair of similarity ``s`` shares no band with probability ``(1 - s ** band_size) ** bands``.
    By default that is 3e-6 at 0.8 and 7e-9 at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5
    seed: int = 0

    def is_reached[Sizes: (Column, np.ndarray)](
        self, intersection: Sizes, union: Sizes
    ) -> Sizes:
        """Return whether these intersection and union sizes meet the threshold, without rounding."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return intersection * ratio.denominator >= union * ratio.numerator


def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Documents are linked if the Jaccard similarity of their full shingle sets meets the threshold.
    ``component_id`` is the smallest ``doc_id`` in the connected component; that document is kept.

    A null text or one without words has no shingles and is never linked. Rows that share a
    ``doc_id`` count as one document with the edges of all its texts. A row with a null id has a
    null component and is kept. Other columns are ignored. Empty input gives an empty result.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    sketches = checkpoint_table(_compute_sketches(texts, similarity))
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    duplicate_keys = _find_duplicate_keys(
        valid_sketches, "fingerprint", F.min("doc_id").alias("original")
    )
    with_original = checkpoint_table(
        skew_aware_join(valid_sketches, duplicate_keys, "fingerprint").drop(
            "fingerprint", "size"
        )
    )
    is_duplicate = F.coalesce(F.col("doc_id") > F.col("original"), F.lit(False))
    duplicate_edges = (
        with_original.filter(is_duplicate)
        .select("doc_id", "original")
        .toDF("high", "low")
    )

    band = F.explode("bands").alias("band")
    entries = checkpoint_table(
        _find_band_collisions(
            with_original.filter(~is_duplicate).select("doc_id", "n_shingles", band)
        )
    )
    texts = checkpoint_table(
        texts.join(entries.select("doc_id").distinct(), "doc_id").distinct()
    )

    def merge_components(edges: DataFrame, seats: DataFrame) -> DataFrame:
        return connected_components(edges.union(_verify(seats, texts, similarity)))

    centre_tiles = checkpoint_table(_build_centre_tiles(entries))
    components = merge_components(duplicate_edges, centre_tiles)
    members = _drop_compared_clusters(
        _find_unresolved_clusters(_with_component_id(entries, components)), centre_tiles
    )
    outside_counts = members.filter("outside").groupBy("circle").count()
    oversized_clusters = checkpoint_table(
        outside_counts.filter(F.col("count") > BLOCK_DOCUMENTS).select("circle")
    )
    components = merge_components(
        components,
        _build_cross_component_tiles(
            skew_aware_join(members, oversized_clusters, "circle", "anti")
        ),
    )
    if not oversized_clusters.isEmpty():
        remaining_members = _update_member_components(
            skew_aware_join(members, oversized_clusters, "circle", "semi"), components
        )
        components = merge_components(
            components,
            _build_cross_component_tiles(
                _prune_candidates(remaining_members, texts, similarity)
            ),
        )
    return _with_component_id(
        sketches.select("doc_id", "n_shingles"), components
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` keeps, with all their columns."""
    duplicate_ids = (
        near_duplicate_groups(documents, similarity).filter("NOT kept").select("doc_id")
    )
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    signature_length = similarity.bands * similarity.band_size

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            doc_shingles = shingle_sets(batch["text"], similarity.shingle_words)
            signatures = np.stack(
                [
                    minhash_signature(shingles, signature_length, similarity.seed)
                    for shingles in doc_shingles
                ]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in doc_shingles],
                    "fingerprint": [
                        xxhash.xxh3_128_hexdigest(shingles) for shingles in doc_shingles
                    ],
                    "bands": list(band_keys(signatures, similarity.bands)),
                }
            )

    return prepare_for_arrow(texts).mapInArrow(sketch_batches, _SKETCH)


def _find_duplicate_keys(rows: DataFrame, key: str, agg_expr: Column) -> DataFrame:
    """Return the duplicated values of ``key``, with their row count (``size``) and ``agg_expr``."""
    return checkpoint_table(
        rows.groupBy(key).agg(F.count("*").alias("size"), agg_expr).filter("size > 1")
    )


def _find_band_collisions(entries: DataFrame) -> DataFrame:
    """Return entries that share a ``band``, with the bucket's ``size`` and ``first`` document.

    Nearly all bands are unique, so map-side aggregation would not reduce the data. They are
    shuffled once and counted in a window; only hot bands are aggregated and joined back.
    """
    regular_entries, hot_entries = split_by_hot_keys(entries, "band")
    band_window = Window.partitionBy("band")
    min_doc_id = F.min("doc_id")
    with_stats = regular_entries.withColumns(
        {"size": F.count("*").over(band_window), "first": min_doc_id.over(band_window)}
    )
    if hot_entries is not None:
        hot_buckets = _find_duplicate_keys(
            hot_entries, "band", min_doc_id.alias("first")
        )
        with_stats = with_stats.unionByName(
            skew_aware_join(hot_entries, hot_buckets, "band", "inner")
        )
    return with_stats.filter("size > 1")


def _with_component_id(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.toDF("doc_id", "component_id"), "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _build_centre_tiles(entries: DataFrame) -> DataFrame:
    """Build tiles of one block and its centre, the candidate with the largest total bucket size."""
    centrality = entries.groupBy("doc_id").agg(
        F.struct(F.sum("size"), "doc_id").alias("standing")
    )
    max_centrality = F.max("standing").alias("standing")
    centres = checkpoint_table(
        entries.join(centrality, "doc_id").groupBy("band").agg(max_centrality)
    )
    members = _assign_blocks(
        skew_aware_join(entries, centres, "band")
        .groupBy("doc_id", "n_shingles")
        .agg(F.max("standing")["doc_id"].alias("circle"), F.lit(True).alias("outside"))
    )
    with_centre = F.explode(F.array("doc_id", "circle")).alias("doc_id")
    tile_assignments = members.select(
        F.struct("circle", "block").alias("tile"), with_centre
    )
    return tile_assignments.distinct().withColumn("component_id", F.col("doc_id"))


def _find_unresolved_clusters(entries: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, flagged ``outside`` if not in the largest component.

    Overlapping buckets are merged into clusters (``circle``) so that a pair is compared about once
    instead of once per band: small buckets by their first document, large ones by their largest
    component (``main``).
    """
    entries = checkpoint_table(entries)
    unresolved_buckets = checkpoint_table(
        entries.groupBy("band", "component_id")
        .count()
        .groupBy("band")
        .agg(
            F.count("*").alias("groups"),
            F.max(F.struct("count", "component_id")).alias("main"),
        )
        .filter("groups > 1")
        .select("band", F.col("main.component_id").alias("main"))
    )
    is_large = F.col("size") > BLOCK_DOCUMENTS // 16
    cluster_key = F.concat_ws("/", "main", F.when(~is_large, F.col("first"))).alias(
        "circle"
    )
    is_outside = (F.col("component_id") != F.col("main")).alias("outside")
    return checkpoint_table(
        skew_aware_join(entries, unresolved_buckets, "band", "inner")
        .select("doc_id", "n_shingles", "component_id", "main", cluster_key, is_outside)
        .distinct()
    )


def _drop_compared_clusters(members: DataFrame, seats: DataFrame) -> DataFrame:
    """Drop clusters contained in a single tile, since all their pairs were already compared."""
    cluster_sizes = members.groupBy("circle").count()
    tile_counts = members.join(seats, "doc_id").groupBy("circle", "tile").count()
    split_clusters = checkpoint_table(
        cluster_sizes.join(tile_counts, ["circle", "count"], "anti").select("circle")
    )
    return checkpoint_table(skew_aware_join(members, split_clusters, "circle", "semi"))


def _update_member_components(members: DataFrame, components: DataFrame) -> DataFrame:
    members = _with_component_id(members.drop("component_id"), components)
    is_outside = F.col("component_id") != F.coalesce("new_main", "main")
    members = skew_aware_join(
        checkpoint_table(members), components.toDF("main", "new_main"), "main"
    )
    return checkpoint_table(members.withColumn("outside", is_outside))


def _prune_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members that provably cannot match another component in their cluster.

    A shingle exclusive to one component adds to a pair's union but not to its intersection. This
    prunes pages that only share a template, however many there are.
    """
    member_texts = texts.join(
        members.select("doc_id", "component_id").distinct(), "doc_id"
    )
    members = checkpoint_table(
        members.join(
            _count_exclusive_shingles(member_texts, similarity), "doc_id", "left"
        ).fillna(0)
    )
    cluster_minimums = F.min("private").alias("fewest"), F.min("n_shingles").alias(
        "smallest"
    )
    members = skew_aware_join(
        members,
        checkpoint_table(members.groupBy("circle").agg(*cluster_minimums)),
        "circle",
    )
    max_intersection = F.col("n_shingles") - F.col("private")
    min_union = F.col("n_shingles") + F.greatest(
        "fewest", F.col("smallest") - max_intersection
    )
    return members.filter(similarity.is_reached(max_intersection, min_union))


def _count_exclusive_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return a lower bound (``private``) on each document's count of component-exclusive shingles."""
    aggregations = [
        (name, agg_func)
        for name in ("doc_id", "component_id")
        for agg_func in ("min", "max")
    ]

    def aggregate_by_shingle(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            doc_shingles = shingle_sets(batch["text"], similarity.shingle_words)
            row_indices = np.repeat(
                np.arange(len(doc_shingles)),
                [len(shingles) for shingles in doc_shingles],
            )
            exploded = pa.table(batch.drop_columns("text").take(row_indices))
            exploded = exploded.append_column(
                "shingle", [np.concatenate(doc_shingles).view(np.int64)]
            )
            yield from exploded.group_by("shingle", use_threads=False).aggregate(
                aggregations
            ).to_batches()

    schema = ", ".join(
        f"{name} bigint" for name in ["shingle", *map("_".join, aggregations)]
    )
    min_max_doc_ids = F.array_distinct(
        F.array(F.min("doc_id_min"), F.max("doc_id_max"))
    )
    is_exclusive = F.min("component_id_min") == F.max("component_id_max")
    return (
        texts.mapInArrow(aggregate_by_shingle, schema)
        .groupBy("shingle")
        .agg(F.when(is_exclusive, min_max_doc_ids).alias("holders"))
        .select(F.explode("holders").alias("doc_id"))
        .groupBy("doc_id")
        .agg(F.count("*").alias("private"))
    )


def _build_cross_component_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each ``outside`` member with every other member of its cluster."""
    members = _assign_blocks(members)
    num_partners = F.col("outer_blocks") + F.when(
        F.col("outside"), F.col("inner_blocks")
    ).otherwise(0)
    is_only_block = F.col("outside") & (num_partners == 1)
    tile = F.struct(
        "circle", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return (
        members.filter(num_partners > 0)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        .filter((F.col("partner") != F.col("block")) | is_only_block)
        .select(tile.alias("tile"), "doc_id", "component_id")
    )


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition each cluster into bounded blocks, numbering the ``outside`` blocks first."""
    members = checkpoint_table(members)
    is_outside = F.col("outside")
    block_fraction = F.greatest(
        F.col("n_shingles") / BLOCK_SHINGLES, F.lit(1 / BLOCK_DOCUMENTS)
    )
    block_counts = members.groupBy("circle").agg(
        F.ceil(F.sum(F.when(is_outside, block_fraction).otherwise(0))).alias(
            "outer_blocks"
        ),
        F.ceil(F.sum(F.when(is_outside, 0).otherwise(block_fraction))).alias(
            "inner_blocks"
        ),
    )
    id_hash = F.xxhash64("doc_id")
    inner_block = F.col("outer_blocks") + F.pmod(id_hash, "inner_blocks")
    block = F.when(is_outside, F.pmod(id_hash, "outer_blocks")).otherwise(inner_block)
    return skew_aware_join(
        members, checkpoint_table(block_counts), "circle"
    ).withColumn("block", block)


def _verify(
    seats: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return a spanning forest of the components linked by exact Jaccard similarity in each tile.

    ``seats`` holds the document-to-tile assignments.
    """

    def find_edges(tile: pa.Table) -> pa.Table:
        doc_shingles = shingle_sets(
            tile["text"].combine_chunks(), similarity.shingle_words
        )
        component_ids = tile["component_id"].to_numpy()
        root_ids = min_reachable_labels(
            similarity.is_reached(*intersection_and_union_sizes(doc_shingles)),
            component_ids,
        )
        return pa.table(
            {
                "high": component_ids[component_ids > root_ids],
                "low": root_ids[component_ids > root_ids],
            }
        )

    return (
        seats.join(texts, "doc_id")
        .groupBy("tile")
        .applyInArrow(find_edges, "high bigint, low bigint")
    )
