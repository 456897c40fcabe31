"""Product quantisation with exact integer arithmetic over dictionary-encoded dimensions.

A vector is split into subvectors, and each is replaced by the index of the nearest centroid in its
subspace's codebook. After scaling to integers, a dimension has far fewer distinct values than there
are vectors, so each block of vectors is dictionary-encoded once, per dimension. Each iteration then
builds lookup tables of squared differences between dictionary values and centroids, and sums the
lookups to get subvector distances. Only the codebook aggregates ever leave the executors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, forall, mode, size

from sunsieve.llm.arrays import to_binary_array
from sunsieve.llm.identity import deduplicate_by_id
from sunsieve.session import materialize

# Maximum components and vectors per block. The vector limit keeps dictionary codes within 16 bits.
_BLOCK_COMPONENTS = 1 << 22
_BLOCK_VECTORS = 1 << 16
_BLOCK_SCHEMA = "vec_ids binary, dictionaries array<binary>, codes array<binary>"
_CODEC_SCHEMA = "scale bigint, shape array<int>, components array<bigint>"


@dataclass(frozen=True)
class Quantizer:
    """Product quantisation settings.

    A code has ``n_parts`` bytes, each indexing one of ``n_entries`` centroids trained for
    ``n_passes`` iterations. A component x is converted to the integer floor(``scale`` * x).
    """

    n_parts: int = 8
    n_entries: int = 16
    n_passes: int = 6
    scale: int = 4096

    def integers(self, vectors: np.ndarray) -> np.ndarray:
        """Scale row vectors to integers. Raises if a squared distance could overflow int64."""
        scaled = np.floor(vectors.astype(np.float64) * self.scale)
        if np.abs(scaled).max() > math.isqrt(2**63 // vectors.shape[1] - 1) // 2:
            raise ValueError(f"A component is too large for the scale {self.scale}")
        return scaled.astype(np.int64)


@dataclass(frozen=True)
class Codec:
    """Encodes and decodes vectors using integer ``codebooks`` (subspace, centroid, dimension)."""

    codebooks: np.ndarray
    scale: int

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Codec":
        """Load the codec saved in ``folder``."""
        scale, shape, components = (
            spark.read.schema(_CODEC_SCHEMA).parquet(folder).first()
        )
        return Codec(np.array(components, np.int64).reshape(shape), scale)

    def write(self, spark: SparkSession, folder: str) -> None:
        """Save the codec to a new folder as a single Parquet row."""
        row = self.scale, list(self.codebooks.shape), self.codebooks.ravel().tolist()
        spark.createDataFrame([row], _CODEC_SCHEMA).write.parquet(folder)

    def encode(self, embeddings: DataFrame) -> DataFrame:
        """Encode new vectors without retraining the codebooks, so existing codes remain valid.

        Rows are filtered as in ``compress_vectors``, and vectors whose length does not match the
        codebooks are dropped. Raises if the codebooks were trained on no vectors.
        """
        n_subspaces, n_centroids, sub_dim = self.codebooks.shape
        if not n_centroids:
            raise ValueError("The codebooks have no entries")
        vectors = _filter_finite_embeddings(embeddings).filter(
            size("embedding") == n_subspaces * sub_dim
        )
        blocks = _encode_blocks(
            vectors, n_subspaces * sub_dim, Quantizer(scale=self.scale)
        )
        return _assign_codes(blocks, self.codebooks)

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Reconstruct the ``embedding`` of each ``vec_id`` with a non-null ``code``."""
        codebooks = self.codebooks / self.scale
        subspaces = np.arange(len(self.codebooks))

        @arrow_udf("array<double>")
        def decode(codes: pa.Array) -> pa.Array:
            centroid_ids = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(
                -1, len(subspaces)
            )
            vectors = codebooks[subspaces, centroid_ids].reshape(len(codes), -1)
            return pa.array(list(vectors), pa.list_(pa.float64()))

        return encoded.dropna(subset="code").select(
            "vec_id", decode("code").alias("embedding")
        )


@dataclass(frozen=True)
class CompressedVectors(Codec):
    """A trained codec with its valid training ``vectors`` and their ``codes``.

    ``codes`` has the columns ``vec_id``, ``code`` (one byte per subspace) and ``error`` (the
    squared reconstruction error).
    """

    vectors: DataFrame
    codes: DataFrame

    def decoded(self) -> DataFrame:
        """Reconstruct the training vectors from their codes."""
        return self.decode(self.codes)


@dataclass(frozen=True)
class _Block:
    """A block of dictionary-encoded vectors.

    Dimension ``d`` of vector ``i`` is ``dictionaries[d][codes[d][i]]``.
    """

    vec_ids: np.ndarray
    dictionaries: list[np.ndarray]
    codes: list[np.ndarray]

    @classmethod
    def read(cls, batches: Iterator[pa.RecordBatch]) -> Iterator["_Block"]:
        for batch in batches:
            for vec_ids, dictionaries, codes in zip(*batch.columns):
                yield cls(
                    np.frombuffer(vec_ids.as_buffer(), np.int64),
                    [
                        np.frombuffer(values.as_buffer(), np.int32)
                        for values in dictionaries
                    ],
                    [np.frombuffer(column.as_buffer(), np.uint16) for column in codes],
                )

    def nearest(
        self, subspace: int, codebook: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid in ``subspace`` and the squared distance to it.

        Ties go to the lowest centroid index.
        """
        distances = np.zeros((len(self.vec_ids), len(codebook)), np.int64)
        for dimension, centroid_values in enumerate(
            codebook.T, subspace * codebook.shape[1]
        ):
            distance_table = (
                np.subtract.outer(self.dictionaries[dimension], centroid_values) ** 2
            )
            distances += distance_table.take(self.codes[dimension], axis=0)
        return distances.argmin(axis=1), distances.min(axis=1)


def _filter_finite_embeddings(embeddings: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    deduplicated = deduplicate_by_id(embeddings, "vec_id", "embedding")
    return deduplicated.filter(is_finite & (size("embedding") > 0))


def _encode_blocks(
    vectors: DataFrame, n_dimensions: int, quantizer: Quantizer
) -> DataFrame:
    block_size = max(1, min(_BLOCK_VECTORS, _BLOCK_COMPONENTS // n_dimensions))

    def encode_block(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = batch["embedding"].flatten().to_numpy().reshape(-1, n_dimensions)
        columns = [
            np.unique(column, return_inverse=True)
            for column in quantizer.integers(values).T
        ]
        block = {
            "vec_ids": batch["vec_id"].to_numpy().tobytes(),
            "dictionaries": [
                dictionary.astype(np.int32).tobytes() for dictionary, _ in columns
            ],
            "codes": [codes.astype(np.uint16).tobytes() for _, codes in columns],
        }
        return pa.RecordBatch.from_pylist([block])

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            buffer = pa.concat_batches([buffer, batch]) if buffer else batch
            while len(buffer) >= block_size:
                yield encode_block(buffer[:block_size])
                buffer = buffer[block_size:]
        if buffer:
            yield encode_block(buffer)

    projected = vectors.select(col("vec_id").cast("long"), "embedding")
    return projected.mapInArrow(encode_partition, _BLOCK_SCHEMA)


def _refine_codebooks(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Update each centroid to the floored mean of its subvectors; empty clusters are unchanged."""
    _, n_centroids, sub_dim = codebooks.shape

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(codebooks)
        counts = np.zeros_like(codebooks)
        for block in _Block.read(batches):
            for subspace, codebook in enumerate(codebooks):
                centroid_ids, _ = block.nearest(subspace, codebook)
                counts[subspace] += np.bincount(centroid_ids, minlength=n_centroids)[
                    :, None
                ]
                for offset, dimension in enumerate(
                    range(subspace * sub_dim, (subspace + 1) * sub_dim)
                ):
                    values = block.dictionaries[dimension].astype(np.int64)
                    np.add.at(
                        sums[subspace, :, offset],
                        centroid_ids,
                        values[block.codes[dimension]],
                    )
        slots = np.flatnonzero(counts)
        yield pa.record_batch(
            {"slot": slots, "sum": sums.flat[slots], "count": counts.flat[slots]}
        )

    totals = (
        blocks.mapInArrow(aggregate_partition, "slot bigint, sum bigint, count bigint")
        .groupBy("slot")
        .agg(F.sum(col("sum").cast("decimal(38, 0)")), F.sum("count"))
    )
    refined = codebooks.copy()
    for slot, total, count in totals.collect():
        refined.flat[slot] = int(total) // count
    return refined


def _assign_codes(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    def assign_centroids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _Block.read(batches):
            centroid_ids, distances = zip(
                *map(block.nearest, range(len(codebooks)), codebooks)
            )
            codes = np.column_stack(centroid_ids).astype(np.uint8)
            assignments = {
                "vec_id": block.vec_ids,
                "code": to_binary_array(
                    np.full(len(codes), len(codebooks)), codes.ravel()
                ),
                "error": sum(distances),
            }
            yield pa.record_batch(assignments)

    return blocks.mapInArrow(
        assign_centroids, "vec_id bigint, code binary, error bigint"
    )


def compress_vectors(
    embeddings: DataFrame, quantizer: Quantizer = Quantizer()
) -> CompressedVectors:
    """Train codebooks on all embeddings, seeded from the lowest ids, and encode each embedding.

    Drops rows with a null ``vec_id`` and vectors that are null, are empty, contain a null or
    non-finite component, or differ from the most common length. Rows are deduplicated by id (see
    ``deduplicate_by_id``). With fewer vectors than ``n_entries``, each codebook has one centroid
    per vector, and so none for empty input. Distance ties go to the lowest centroid index. The
    arithmetic is exact, so the result does not depend on partitioning.
    """
    if not 0 < quantizer.n_entries <= 256:
        raise ValueError("A codebook has 1 to 256 entries")
    length = size("embedding")
    finite_vectors = _filter_finite_embeddings(embeddings)
    n_dimensions = (
        finite_vectors.agg(mode(length, deterministic=True)).first()[0]
        or quantizer.n_parts
    )
    if n_dimensions % quantizer.n_parts:
        raise ValueError(
            f"{n_dimensions} dimensions make no {quantizer.n_parts} equal parts"
        )
    vectors = finite_vectors.filter(length == n_dimensions)
    blocks = materialize(_encode_blocks(vectors, n_dimensions, quantizer))
    seeds = (
        vectors.orderBy("vec_id")
        .limit(quantizer.n_entries)
        .select("embedding")
        .collect()
    )
    centroids = (
        quantizer.integers(np.array(seeds)[:, 0]) if seeds else np.zeros(0, np.int64)
    )
    shape = len(seeds), quantizer.n_parts, n_dimensions // quantizer.n_parts
    codebooks = centroids.reshape(shape).swapaxes(0, 1).copy()
    for _ in range(quantizer.n_passes if seeds else 0):
        codebooks = _refine_codebooks(blocks, codebooks)
    return CompressedVectors(
        codebooks, quantizer.scale, vectors, _assign_codes(blocks, codebooks)
    )
