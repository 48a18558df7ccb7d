"""Near-duplicate detection: a Jaccard self-join on word shingles that never materializes the pairs as rows.

1. Documents with identical words are deduplicated into one representative, which tracks its number of copies.
2. Representatives that share a MinHash LSH bucket are candidates. Their signatures are compared incrementally, and a
   pair is pruned once its posterior probability of reaching the threshold falls below the tolerance.
3. The texts of the remaining pairs are fetched and verified with exact Jaccard similarity.
4. Links (verified pairs) are counted within each task. Only a spanning forest is passed to connected components.

Steps 2 and 3 split large groups into blocks, and a task processes one *tile* (a pair of blocks) at a time. This spreads
a skewed group of near-duplicates across executors, and its pairs exist only as arrays inside tasks.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from fraudloom.graph.components import connected_components
from fraudloom.llm import arrays, minhash
from fraudloom.llm.minhash import SimilarityConfig
from fraudloom.llm.tables import (
    Workspace,
    materialize,
    narrowed,
    pack,
    unpack,
    sanitized_text,
)
from fraudloom.operators.skew import join_dimension

BLOCK_SIGNATURES = 1024
BLOCK_TEXTS = 512
BLOCK_SHINGLES = 500_000
_PAIRS_AT_ONCE = 1 << 17
_BAND_TILE = ("band", "key", "low", "high")
_TEXT_TILE = ("low", "high")


def cluster_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per `doc_id` with its cluster (`class_id`) and its number of near-duplicates (`n_links`).

    A cluster is a connected component of similar documents, identified by its smallest id. Every link is verified.
    The false negative rate is about the tolerance for pairs at the threshold, and far lower above it.

    A text shorter than one shingle matches only its exact duplicates. A null text or one with no words matches nothing.
    Rows that share a `doc_id` count as one document, using the text with the smallest hash. Rows with a null `doc_id`
    are excluded. Other columns are ignored.
    """
    texts = documents.select(
        col("doc_id").cast("long"), sanitized_text().alias("text")
    ).dropna()
    texts = texts.withColumn("version", xxhash64("text"))
    with Workspace(documents.sparkSession) as workspace:
        sketches = workspace.pin(_compute_sketches(texts, similarity))
        representatives = workspace.pin(_select_representatives(sketches))
        candidates = workspace.pin(
            _find_candidates(representatives, similarity, workspace)
        )
        links = workspace.pin(_verify_candidates(candidates, texts, similarity))
        clusters = workspace.pin(_assign_clusters(representatives, links, workspace))
        members = join_dimension(
            sketches.select("doc_id", "content"),
            clusters,
            "content",
            spread_by="doc_id",
        )
        class_id = coalesce("class_id", "doc_id")
        n_links = coalesce("n_links", lit(0))
        return materialize(
            members.select(
                "doc_id", class_id.alias("class_id"), n_links.alias("n_links")
            )
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster, the one with the smallest `doc_id`. Rows with a null `doc_id` are all kept."""
    duplicates = cluster_near_duplicates(documents, similarity).filter(
        col("doc_id") != col("class_id")
    )
    rows = pack(
        documents, doc_id=col("doc_id").cast("long"), version=xxhash64(sanitized_text())
    ).dropna()
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("version"))
    unique_docs = rows.withColumn("place", row_number).filter(col("place") == 1)
    return unpack(unique_docs.join(duplicates, "doc_id", "left_anti")).union(
        documents.filter(col("doc_id").isNull())
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's word digest (`content`), shingle count (`shingles`) and MinHash `signature`."""

    @arrow_udf("content binary, shingles long, signature array<long>")
    def sketch_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in arrays.chunk_texts(batch):
                hashes, offsets = minhash.shingles(batch[chunk], similarity.width)
                sizes = np.diff(offsets)
                matrix = minhash.compute_signatures(
                    hashes, offsets[:-1][sizes > 0], similarity.bands
                )
                digests = [
                    xxhash.xxh3_128_digest(hashes[a:b]) if b > a else None
                    for a, b in pairwise(offsets)
                ]
                signature = arrays.to_list_array(
                    matrix.ravel(),
                    arrays.sizes_to_offsets(matrix.shape[1] * (sizes > 0)),
                )
                yield arrays.to_struct_array(
                    content=pa.array(digests, pa.binary()),
                    shingles=sizes,
                    signature=signature,
                )

    sketches = texts.select("doc_id", "version", sketch_texts("text").alias("sketch"))
    return (
        sketches.groupBy("doc_id")
        .agg(min_by("sketch", "version").alias("sketch"))
        .select("doc_id", "sketch.*")
    )


def _select_representatives(sketches: DataFrame) -> DataFrame:
    sketch_aggs = [any_value(name).alias(name) for name in ("shingles", "signature")]
    groups = sketches.filter(col("content").isNotNull()).groupBy("content")
    return groups.agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies"), *sketch_aggs
    )


def _find_candidates(
    representatives: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Return one row per representative and text tile (`low`, `high`) in which it has an unpruned candidate pair."""
    members = _assign_text_blocks(
        workspace.pin(
            _filter_shared_buckets(representatives, similarity.bands, workspace)
        ),
        workspace,
    )
    members = members.select(
        "doc_id", "copies", "block", "signature", inline("buckets")
    )
    members = members.withColumn("own", pmod(xxhash64("doc_id", "band"), col("blocks")))
    members = members.withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
    tile_cols = {"low": least("own", "other"), "high": greatest("own", "other")}
    tiles = members.withColumns({"key": get("signature", "band"), **tile_cols}).drop(
        "other", "blocks"
    )
    tiles = tiles.repartition(*_BAND_TILE).sortWithinPartitions(*_BAND_TILE, "own")
    prune = partial(_prune_tiles, least_matches=similarity.least_matches())
    return tiles.mapInArrow(
        prune, "doc_id long, copies long, block long, low long, high long"
    ).distinct()


def _filter_shared_buckets(
    representatives: DataFrame, bands: int, workspace: Workspace
) -> DataFrame:
    """Return representatives that share LSH `buckets` with others, with the smallest id in those buckets as `family`."""
    keys = representatives.select(
        "doc_id", posexplode(F.slice("signature", 1, bands)).alias("band", "key")
    )
    keys = keys.select("doc_id", "band", xxhash64("band", "key").alias("bucket"))
    buckets = keys.groupBy("bucket").agg(
        count("*").alias("size"), F.min("doc_id").alias("first")
    )
    shared = workspace.pin(buckets.filter(col("size") > 1))
    matched = join_dimension(
        narrowed(keys, shared, "bucket"),
        shared,
        "bucket",
        "inner",
        spread_by="doc_id",
        drawn_from=keys,
    )
    entry = struct("band", ceil(col("size") / BLOCK_SIGNATURES).alias("blocks"))
    members = matched.groupBy("doc_id").agg(
        collect_list(entry).alias("buckets"), F.min("first").alias("family")
    )
    return members.join(representatives.drop("content"), "doc_id")


def _assign_text_blocks(members: DataFrame, workspace: Workspace) -> DataFrame:
    """Split each `family` into bounded blocks. Similar texts usually share a `family`, so each is copied to few tiles."""
    n_blocks = ceil(
        greatest(count("*") / BLOCK_TEXTS, F.sum("shingles") / BLOCK_SHINGLES)
    )
    oversized = workspace.pin(
        members.groupBy("family").agg(n_blocks.alias("parts")).filter(col("parts") > 1)
    )
    salt = pmod(xxhash64("doc_id"), coalesce("parts", lit(1)))
    return join_dimension(members, oversized, "family", spread_by="doc_id").withColumn(
        "block", xxhash64("family", salt)
    )


def _prune_tiles(
    batches: Iterator[pa.RecordBatch], least_matches: list[int]
) -> Iterator[pa.RecordBatch]:
    for tiles, offsets in arrays.rebatch_by_group(batches, _BAND_TILE):
        signatures = arrays.flatten_list_array(tiles["signature"])[0].reshape(
            len(tiles), -1
        )
        bands = tiles["band"].to_numpy()
        blocks, block_indices = np.unique(
            tiles["block"].to_numpy(), return_inverse=True
        )
        row_block_keys = []
        for pairs in _generate_pairs(tiles, offsets):
            left, right = minhash.prune_candidate_pairs(
                signatures,
                *_deduplicate_band_pairs(signatures, bands, *pairs),
                least_matches,
            )
            for row, other_row in ((left, right), (right, left)):
                row_block_keys.append(
                    pa.array(row * len(blocks) + block_indices[other_row]).unique()
                )
        rows, other_indices = np.divmod(
            pa.chunked_array(row_block_keys).unique().to_numpy(), len(blocks)
        )
        row_blocks = blocks[block_indices[rows]]
        other_blocks = blocks[other_indices]
        columns = {
            name: tiles[name].to_numpy()[rows] for name in ("doc_id", "copies", "block")
        }
        yield pa.record_batch(
            {
                **columns,
                "low": np.minimum(row_blocks, other_blocks),
                "high": np.maximum(row_blocks, other_blocks),
            }
        )


def _generate_pairs(
    tiles: pa.Table, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's row index pairs, within its single block or across its two. Rows must be sorted by block."""
    rows = np.arange(len(tiles))
    tile_indices = arrays.offsets_to_parent_indices(offsets)
    block_offsets = arrays.run_offsets(tile_indices, tiles["own"].to_numpy())
    is_single_block = tiles["low"].to_numpy() == tiles["high"].to_numpy()
    right_starts = np.where(
        is_single_block,
        rows + 1,
        block_offsets[1:][arrays.offsets_to_parent_indices(block_offsets)],
    )
    pair_counts = offsets[1:][tile_indices] - right_starts
    for chunk in arrays.chunk_by_size(pair_counts, _PAIRS_AT_ONCE):
        yield np.repeat(rows[chunk], pair_counts[chunk]), arrays.concat_ranges(
            right_starts[chunk], pair_counts[chunk]
        )


def _deduplicate_band_pairs(
    signatures: np.ndarray, bands: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that already collided in an earlier band."""
    for band in range(bands[left].max(initial=0)):
        keys = signatures[:, band]
        is_new = (keys[left] != keys[right]) | (bands[left] <= band)
        left, right = left[is_new], right[is_new]
    return left, right


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each linked representative's link count and the smallest id in its component (`anchor`), per tile."""
    candidate_texts = narrowed(texts, candidates, "doc_id").join(
        candidates.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    candidate_texts = candidate_texts.groupBy("doc_id").agg(
        min_by("text", "version").alias("text")
    )
    tiles = (
        candidates.join(candidate_texts, "doc_id")
        .repartition(*_TEXT_TILE)
        .sortWithinPartitions(*_TEXT_TILE, "doc_id")
    )
    return tiles.mapInArrow(
        partial(_verify_tiles, similarity=similarity),
        "doc_id long, n_links long, anchor long",
    )


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for tiles, offsets in arrays.rebatch_by_group(batches, _TEXT_TILE):
        ids, copies, blocks, low, high = (
            tiles[c].to_numpy() for c in ("doc_id", "copies", "block", *_TEXT_TILE)
        )
        n_links, anchors = np.zeros_like(ids), ids.copy()
        for start, stop in pairwise(offsets):
            tile = slice(start, stop)
            shingle_sets = minhash.shingles(
                tiles["text"][tile].combine_chunks(), similarity.width
            )
            adjacency = minhash.jaccard_matrix(*shingle_sets) >= similarity.threshold
            adjacency &= (blocks[tile, None] != blocks[tile]) | (
                low[start] == high[start]
            )
            np.fill_diagonal(adjacency, False)
            n_links[tile], anchors[tile] = (
                adjacency @ copies[tile],
                ids[tile][_label_components(adjacency)],
            )
        yield pa.record_batch(
            {"doc_id": ids, "n_links": n_links, "anchor": anchors}
        ).filter(n_links > 0)


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of an adjacency matrix with the smallest row index in its connected component."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]


def _assign_clusters(
    representatives: DataFrame, links: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return `class_id` and `n_links` for every `content` digest that has exact or near-duplicates."""
    forest = links.select(col("doc_id").alias("node"), col("anchor").alias("neighbour"))
    components = connected_components(forest.filter(col("node") != col("neighbour")))
    cluster_ids = workspace.pin(
        components.groupBy("component").agg(F.min("node").alias("class_id"))
    )
    assignments = join_dimension(
        components, cluster_ids, "component", spread_by="node"
    ).withColumnRenamed("node", "doc_id")
    link_counts = (
        links.groupBy("doc_id")
        .agg(F.sum("n_links").alias("n_links"))
        .join(assignments, "doc_id")
    )
    joined = representatives.select("doc_id", "content", "copies").join(
        link_counts, "doc_id", "left"
    )
    n_links = coalesce("n_links", lit(0)) + col("copies") - 1
    clusters = joined.select(
        "content",
        coalesce("class_id", "doc_id").alias("class_id"),
        n_links.alias("n_links"),
    )
    return clusters.filter(col("n_links") > 0)
