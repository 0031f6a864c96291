"""Cluster near-duplicate documents by the weighted Jaccard similarity of their TF-IDF shingles.

Signatures follow Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010). Texts that match
in an LSH band are candidates. Candidate pairs are never materialized as rows: texts that share bands are partitioned
into size-bounded tiles, and each task verifies the pairs not yet connected within one tile or between two tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    expr,
    md5,
    octet_length,
    posexplode,
    struct,
    unhex,
)

from threadmill.llm.components import connected_components
from threadmill.llm.id_masks import exclude_ids
from threadmill.llm.joins import (
    join_lookup,
    document_key,
    materialize_for_join,
    apply_per_group,
)
from threadmill.llm.shingles import TfIdf, mix64, shingle_vectors
from threadmill.llm.texts import (
    slice_batches,
    make_list_array,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from threadmill.operators.lookup import lookup
from threadmill.session import PlanThreshold, materialize

# Target number of shingles per tile.
TILE_SHINGLES = PlanThreshold("spark.threadmill.tileShingles", 400_000)

# Added to each text's shingle count to limit the number of very short texts in a tile.
_TEXT_OVERHEAD = 128
_SAMPLING_BATCH_SIZE = 512


@dataclass(frozen=True)
class NearDuplicates:
    """Links texts with a similarity of at least ``threshold`` and clusters them into connected components.

    A shingle is ``width`` consecutive lowercased, whitespace-separated words; a shorter text has a single shingle.
    Shingles are weighted by TF-IDF over the distinct texts. ``smoothing`` adds that fraction of the corpus to every
    document frequency, so that a large cluster of duplicates doesn't down-weight its shared shingles. With the
    default ``bands`` and ``band_rows``, the false negative rate is 1 in 20,000 at the threshold and lower above it.
    Pairs below the threshold are never linked directly.

    Identical texts always share a cluster, even if they are empty or have no words. Null text matches nothing.
    Rows with the same ``doc_id`` are treated as one document, represented by the text with the smallest hash. Rows
    with a null ``doc_id`` are excluded from matching. There is no text length limit, other columns are not read,
    and an empty input produces an empty result.
    """

    threshold: float = 0.8
    width: int = 5
    bands: int = 25
    band_rows: int = 5
    smoothing: float = 0.01

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.width, self.bands, self.band_rows) < 1
            or self.smoothing < 0
        ):
            raise ValueError(
                "The threshold must be above 0 and at most 1, sizes positive, and smoothing not negative."
            )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with its ``class_id``, the smallest id in its cluster. Other columns are ignored."""
        return self._classes(docs, _ExactDuplicates(docs))

    def drop(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to one row per cluster, keeping the smallest id. All columns and null-id rows are preserved."""
        duplicates = _ExactDuplicates(docs)
        return duplicates.without(
            docs, self._classes(docs, duplicates).filter("doc_id != class_id")
        )

    def _classes(self, docs: DataFrame, duplicates: _ExactDuplicates) -> DataFrame:
        texts = duplicates.without(docs, duplicates.originals.filter("doc_id != id"))
        texts = texts.filter("doc_id IS NOT NULL AND text IS NOT NULL").selectExpr(
            "bigint(doc_id) AS id", "text"
        )
        stats = (
            duplicates.originals.filter("doc_id = id")
            .selectExpr("count(n_bytes)", "nvl(sum(n_bytes), 0)")
            .first()
        )
        vectors, weights = shingle_vectors(
            texts, *stats, self.width, self.smoothing, self.threshold
        )
        roots = connected_components(_Linker(self, weights).links(vectors))
        return duplicates.originals.join(roots, "id", "left").selectExpr(
            "doc_id", "nvl(root, id) AS class_id"
        )


class _ExactDuplicates:
    """Exact duplicates in a corpus. ``originals`` maps each ``doc_id`` to the smallest ``id`` with the same text."""

    def __init__(self, docs: DataFrame):
        version = struct(
            document_key().alias("key"),
            unhex(md5("text")).alias("digest"),
            octet_length("text").alias("n_bytes"),
        )
        self._rows = materialize(
            docs.filter("doc_id IS NOT NULL").select(version.alias("version"))
        )
        self._documents = materialize(
            self._rows.groupBy(col("version.key.id").alias("doc_id"))
            .agg(F.min("version").alias("version"), count("*").alias("n_rows"))
            .select("doc_id", "version.*", "n_rows")
        )
        digest_groups = self._documents.groupBy("digest").agg(
            F.min("doc_id").alias("id"), count("*").alias("n")
        )
        with_canonical_id = self._documents.join(
            materialize_for_join(digest_groups.filter("n > 1")), "digest", "left"
        )
        self.originals = with_canonical_id.selectExpr(
            "doc_id", "nvl(id, doc_id) AS id", "n_bytes"
        )
        self._has_repeats = not self._documents.filter("n_rows > 1").isEmpty()

    def without(self, docs: DataFrame, excluded: DataFrame) -> DataFrame:
        """Return one row for each document whose ``doc_id`` is not in ``excluded``."""
        if not self._has_repeats:
            return exclude_ids(docs, col("doc_id"), excluded.select("doc_id"))
        keep_flags = self._documents.join(
            excluded.selectExpr("doc_id", "true AS unwanted"), "doc_id", "left"
        )
        keep_flags = keep_flags.filter("unwanted OR n_rows > 1").selectExpr(
            "key", "unwanted IS NULL AS stays", "doc_id"
        )
        versions = self._rows.selectExpr(
            "version.key.id AS doc_id", "version.key AS other"
        ).distinct()
        keep_flags = keep_flags.join(versions, "doc_id").selectExpr(
            "other AS key", "stays AND other = key AS stays"
        )
        joined, flag_col = join_lookup(
            docs, document_key(), materialize_for_join(keep_flags)
        )
        unmatched = joined.filter(col(flag_col).isNull())
        return unmatched.unionAll(
            joined.filter(col(flag_col)["stays"]).dropDuplicates(["doc_id"])
        ).drop(flag_col)


@dataclass(frozen=True)
class _Linker:
    """Finds enough verified edges to produce the same connected components as verifying every candidate pair."""

    settings: NearDuplicates
    weights: TfIdf

    def links(self, vectors: DataFrame) -> DataFrame:
        signatures = materialize(
            vectors.mapInArrow(
                self._sign, "id BIGINT, size BIGINT, bands ARRAY<BIGINT>"
            )
        )
        members = _assign_tiles(signatures)

        def verify_pairs(assignments: DataFrame) -> DataFrame:
            task_inputs = lookup(
                assignments.distinct(),
                signatures.join(vectors, "id"),
                "id",
                "inner",
                like=assignments,
            )
            return apply_per_group(
                task_inputs, "task", self._verify, "id BIGINT, label BIGINT"
            )

        # Replicate each band's leader into the tile so that the tiles of a large cluster converge on one label.
        leaders = members.groupBy("tile", "band").agg(F.min("leader").alias("id"))
        tile_docs = members.select("tile", "id").unionByName(leaders.drop("band"))
        tile_edges = materialize(
            verify_pairs(
                tile_docs.selectExpr("tile AS task", "id", "id AS side", "id AS label")
            )
        )
        labels = tile_edges.groupBy("id").agg(F.min("label").alias("label"))
        labelled = members.join(labels, "id", "left").selectExpr(
            "bucket", "tile", "id", "nvl(label, id) AS label"
        )
        return tile_edges.unionByName(
            verify_pairs(_assign_cross_tile_tasks(materialize(labelled)))
        )

    def _sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_bands = self.settings.bands
        n_samples = self.settings.bands * self.settings.band_rows
        for batch in slice_batches(batches):
            shingles, weights, offsets = self.weights.of(batch)
            vectors = zip(
                np.split(shingles, offsets[1:-1]), np.split(weights, offsets[1:-1])
            )
            samples = np.stack(
                [consistent_samples(*vector, n_samples) for vector in vectors]
            )
            band_hashes = (
                mix64(samples + np.arange(n_samples))
                .reshape(-1, self.settings.band_rows)
                .sum(axis=1)
            )
            bands = make_list_array(band_hashes, np.arange(len(batch) + 1) * n_bands)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "size": np.diff(offsets) + _TEXT_OVERHEAD,
                    "bands": bands,
                }
            )

    def _verify(self, docs: pa.Table) -> pa.Table:
        """Merge the labels of similar texts that share a band and differ in ``side``. Return the changed labels."""
        shingles, weights, offsets = self.weights.of(docs)
        codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
        lengths = np.diff(offsets)
        totals = segment_sums(weights, offsets)
        bands = pc.list_flatten(docs["bands"]).to_numpy().reshape(len(docs), -1)
        sides = docs["side"].to_numpy()
        initial_labels = docs["label"].to_numpy()
        labels = initial_labels.copy()
        dense = np.zeros(len(codes))
        for i in range(1, len(docs)):
            candidates = np.flatnonzero(
                (labels[:i] != labels[i]) & (sides[:i] != sides[i])
            )
            candidates = candidates[(bands[candidates] == bands[i]).any(axis=1)]
            if len(candidates):
                doc_slice = slice(*offsets[i : i + 2])
                positions = concat_ranges(offsets[candidates], lengths[candidates])
                dense[codes[doc_slice]] = weights[doc_slice]
                overlap = segment_sums(
                    np.minimum(dense[codes[positions]], weights[positions]),
                    lengths_to_offsets(lengths[candidates]),
                )
                dense[codes[doc_slice]] = 0
                is_similar = (
                    overlap / (totals[i] + totals[candidates] - overlap)
                    >= self.settings.threshold - 1e-12
                )
                labels_to_merge = labels[np.append(candidates[is_similar], i)]
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return pa.table({"id": initial_labels, "label": labels}).filter(
            initial_labels != labels
        )


def consistent_samples(
    shingles: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Draw weighted MinHash samples. Each matches between two sets with probability equal to their weighted Jaccard.

    For each shingle and sample, a hash yields two Gamma(2, 1) draws and one uniform draw. These quantize the log
    weight into a level and assign the shingle a cost at that level. The sample is a hash of the minimum-cost
    shingle and its level.
    """
    salts = mix64(np.arange(1, 2 + 5 * n_samples // 4))
    columns = np.arange(n_samples)
    min_cost = np.full(n_samples, np.inf)
    samples = np.zeros(n_samples, np.int64)
    for start in range(0, len(shingles), _SAMPLING_BATCH_SIZE):
        batch_slice = slice(start, start + _SAMPLING_BATCH_SIZE)
        bits = mix64(shingles[batch_slice, None] + salts).view(np.uint16)[
            :, : 5 * n_samples
        ]
        *uniforms, phase = np.hsplit((bits + np.float32(0.5)) / np.float32(1 << 16), 5)
        rate = -np.log(uniforms[0] * uniforms[1])
        scale = -np.log(uniforms[2] * uniforms[3])
        level = np.floor(
            np.log(weights[batch_slice, None], dtype=np.float32) / rate + phase
        )
        cost = np.log(scale) - rate * (level - phase + 1)
        min_indices = cost.argmin(axis=0)
        batch_samples = mix64(
            shingles[batch_slice][min_indices]
            + level[min_indices, columns].astype(np.int64)
        )
        samples = np.where(
            cost[min_indices, columns] < min_cost, batch_samples, samples
        )
        min_cost = np.minimum(cost[min_indices, columns], min_cost)
    return samples


def _assign_tiles(signatures: DataFrame) -> DataFrame:
    """Return one row per text and shared ``bucket``, with the bucket's ``leader`` (minimum id) and the text's ``tile``.

    Texts are grouped by their smallest leader (``family``). Groups too large for one tile are hash-partitioned.
    """
    members = signatures.select(
        "id", "size", posexplode("bands").alias("band", "bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.min("id").alias("leader"), count("*").alias("n")
    )
    texts = materialize(
        members.join(materialize_for_join(buckets.filter("n > 1").drop("n")), "bucket")
        .groupBy("id", "size")
        .agg(
            F.min("leader").alias("family"),
            collect_list(struct("band", "bucket", "leader")).alias("buckets"),
        )
    )
    n_tiles = ceil(F.sum("size") / TILE_SHINGLES.of(signatures.sparkSession)).alias(
        "n_tiles"
    )
    tiled = texts.join(
        materialize_for_join(
            texts.groupBy("family").agg(n_tiles).filter("n_tiles > 1")
        ),
        "family",
        "left",
    )
    return tiled.selectExpr(
        "id",
        "xxhash64(family, pmod(xxhash64(id), nvl(n_tiles, 1))) AS tile",
        "inline(buckets)",
    )


def _assign_cross_tile_tasks(members: DataFrame) -> DataFrame:
    """Assign texts to cross-tile verification tasks.

    Two tiles get a task if they share a bucket in which either has a label other than the bucket's most frequent one.
    """
    counts = members.groupBy("bucket", "label").count()
    modes = counts.groupBy("bucket").agg(
        expr("max(struct(count, label)).label AS usual"), count("*").alias("n")
    )
    unresolved = materialize(
        members.join(materialize_for_join(modes.filter("n > 1").drop("n")), "bucket")
    )
    has_outliers = expr("any(label != usual) AS strays")
    tiles = materialize_for_join(
        unresolved.groupBy("bucket", col("tile").alias("other")).agg(has_outliers)
    )
    outliers = unresolved.filter("label != usual").join(tiles, "bucket")
    assignments = outliers.unionByName(
        unresolved.filter("label = usual").join(tiles.filter("strays"), "bucket")
    )
    task_expr = "xxhash64(least(tile, other), greatest(tile, other)) AS task"
    return assignments.filter("tile != other").selectExpr(
        task_expr, "id", "tile AS side", "label"
    )
