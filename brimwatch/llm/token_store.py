"""Store a tokenized corpus as compressed wavelet-matrix files that support both training and search.

A store is a directory of shard files plus a `manifest` table. Spark commits the manifest last, and only the
files it lists belong to the store. Each shard file is a single checksummed Zstandard frame with these
little-endian sections:

    header       the magic bytes `WMX1`, the plane count (32 bits), then the document and token counts (64 bits each)
    planes       the wavelet matrix of all token ids, most significant bit first, each plane padded to 512-bit blocks
    documents    document ids, then lengths (64 bits each), then one byte per document that is 1 if its id is null

The rank directories are not stored; they are rebuilt in a single pass over the planes.
"""

import struct
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brimwatch.llm.arrays import sizes_to_offsets, split_batches
from brimwatch.llm.corpus import (
    add_document_keys,
    spread,
    get_shuffle_partitions,
    to_utf8_bytes,
)
from brimwatch.llm.tokenization import TOKEN_ID_DTYPE, SharedEncoder
from brimwatch.llm.wavelet import BLOCK_BITS, BitPlane, WaveletMatrix
from brimwatch.operators.running import with_running_aggregates
from brimwatch.session import materialize
from brimwatch.sources import files
from brimwatch.sources.trace_folder import file_system

_MAGIC_BYTES = b"WMX1"
_HEADER_FORMAT = "<4sIQQ"
_SHARD_STATS_SCHEMA = (
    "file string, n_documents bigint, n_tokens bigint, size_bytes bigint"
)


class Shard(NamedTuple):
    """The contents of one shard file. The tokens of document `i` occupy positions `[bounds[i], bounds[i + 1])`."""

    doc_ids: pa.Int64Array
    bounds: np.ndarray
    matrix: WaveletMatrix

    def to_bytes(self) -> bytes:
        parts = [
            struct.pack(
                _HEADER_FORMAT,
                _MAGIC_BYTES,
                len(self.matrix.planes),
                len(self.doc_ids),
                self.matrix.size,
            ),
            *(plane.blocks for plane in self.matrix.planes),
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            np.diff(self.bounds).astype("<i8"),
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
        ]
        return zstandard.ZstdCompressor(write_checksum=True).compress(b"".join(parts))

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        reader = pa.BufferReader(zstandard.decompress(content))
        magic, n_planes, n_documents, n_tokens = struct.unpack(
            _HEADER_FORMAT, reader.read(struct.calcsize(_HEADER_FORMAT))
        )
        if magic != _MAGIC_BYTES:
            raise ValueError("This is not a shard of a token store")
        plane_bytes = (n_tokens // BLOCK_BITS + 1) * BLOCK_BITS // 8
        planes = [
            BitPlane(np.frombuffer(reader.read(plane_bytes), "<u8"), n_tokens)
            for _ in range(n_planes)
        ]
        doc_ids, lengths = np.frombuffer(reader.read(16 * n_documents), "<i8").reshape(
            2, -1
        )
        is_null = np.frombuffer(reader.read(n_documents), bool)
        return cls(
            pa.array(doc_ids, mask=is_null),
            sizes_to_offsets(lengths),
            WaveletMatrix(planes),
        )


def _build_shards(
    shared: SharedEncoder,
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Shard]:
    def build_shard() -> Shard:
        matrix = WaveletMatrix.from_ids(np.concatenate(tokens))
        return Shard(
            pa.array(doc_ids, pa.int64()),
            sizes_to_offsets(list(map(len, tokens))),
            matrix,
        )

    doc_ids, tokens, n_tokens = [], [], 0
    for batch in split_batches(batches):
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(),
            shared.get().encode(batch["text"].to_pylist(), end_id),
        ):
            if tokens and n_tokens + len(ids) > shard_tokens:
                yield build_shard()
                doc_ids, tokens, n_tokens = [], [], 0
            doc_ids.append(doc_id)
            tokens.append(ids)
            n_tokens += len(ids)
    if tokens:
        yield build_shard()


def _write_shards(
    filesystem: fs.FileSystem, directory: str, shards: Iterator[Shard]
) -> Iterator[pa.RecordBatch]:
    """Write each shard atomically and yield its stats. A retried task writes the same bytes to the same file name."""
    for index, shard in enumerate(shards):
        name = f"shard-{TaskContext.get().partitionId():07d}-{index:05d}.wmx"
        content = shard.to_bytes()
        temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as stream:
            stream.write(content)
        filesystem.move(temp_path, f"{directory}/{name}")
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "file": name,
                    "n_documents": len(shard.doc_ids),
                    "n_tokens": shard.matrix.size,
                    "size_bytes": len(content),
                }
            ]
        )


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 22,
) -> "TokenStore":
    """Tokenize `docs`, append `end_id` to each, and write the tokens to a new directory in ascending `doc_id` order.

    A shard contains whole documents totalling at most `shard_tokens` tokens, or a single longer document.
    Executors write the files through Arrow's filesystem API.

    A null or empty text is encoded as just `end_id`. Rows with duplicate ids are all stored, ordered by text
    hash, and rows with a null id sort last. Other columns are ignored. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    if files.names_in(spark, path):
        raise FileExistsError(f"{path} is not empty")
    filesystem, directory = file_system(spark, path)
    filesystem.create_dir(directory)
    build_shards = partial(
        _build_shards, SharedEncoder(spark, tokenizer_path), end_id, shard_tokens
    )

    # The last sort key lets range partitioning split a long run of identical rows.
    sort_keys = [F.asc_nulls_last("doc_id"), "text_key", "origin"]
    sorted_docs = (
        add_document_keys(docs)
        .select(
            "doc_id",
            "text_key",
            to_utf8_bytes(),
            F.spark_partition_id().alias("origin"),
        )
        .repartitionByRange(get_shuffle_partitions(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shard_stats = materialize(
        sorted_docs.mapInArrow(
            lambda batches: _write_shards(filesystem, directory, build_shards(batches)),
            _SHARD_STATS_SCHEMA,
        )
    )
    end_offsets = with_running_aggregates(
        shard_stats.withColumn("end", F.col("n_tokens")), [], ["file"], {"end": F.sum}
    )
    end_offsets.selectExpr(
        *shard_stats.columns, "end - n_tokens AS start"
    ).write.parquet(f"{path}/manifest")
    return TokenStore(spark, path)


class TokenStore:
    """Query interface for an existing token store. Positions are zero-based token offsets across the whole store.

    Attributes:
        manifest: one row per shard: `file`, `n_documents`, `n_tokens`, `size_bytes` and its first position, `start`.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.manifest = spark.read.parquet(f"{path}/manifest")
        self._location = file_system(spark, path)

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start`, `n_tokens` and `token_ids` (packed as little-endian uint32)."""

        def decode_documents(shard: Shard, shard_start: int) -> dict:
            ids = shard.matrix.to_ids().astype(TOKEN_ID_DTYPE)
            return {
                "doc_id": shard.doc_ids,
                "start": shard_start + shard.bounds[:-1],
                "n_tokens": np.diff(shard.bounds),
                "token_ids": [
                    ids[start:stop].tobytes() for start, stop in pairwise(shard.bounds)
                ],
            }

        return self._ask(
            self.manifest,
            decode_documents,
            "doc_id bigint, start bigint, n_tokens bigint, token_ids binary",
        )

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return each `position` and `token_id` in `[start, stop)`, reading only the shards that overlap the range."""

        def read_tokens(shard: Shard, shard_start: int) -> dict:
            positions = np.arange(
                max(start, shard_start), min(stop, shard_start + shard.matrix.size)
            )
            return {
                "position": positions,
                "token_id": shard.matrix.access(positions - shard_start),
            }

        shards = self.manifest.filter(
            (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
        )
        return self._ask(shards, read_tokens, "position bigint, token_id bigint")

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the `occurrences` of each `token_id` using only rank queries, without decoding any text."""
        unique_ids = np.unique(np.array(token_ids, np.int64))

        def count_tokens(shard: Shard, _: int) -> dict:
            return {
                "token_id": unique_ids,
                "found": np.fromiter(
                    map(shard.matrix.count, unique_ids.tolist()), np.int64
                ),
            }

        per_shard = self._ask(
            self.manifest, count_tokens, "token_id bigint, found bigint"
        )
        return per_shard.groupBy("token_id").agg(F.sum("found").alias("occurrences"))

    def occurrences(self, phrase: Sequence[int]) -> DataFrame:
        """Return the `doc_id`, document `offset` and store `position` of each match of `phrase` within a document.

        Select queries locate the phrase's rarest token, then access queries verify the adjacent tokens.
        The phrase must contain at least one token id.
        """
        if not phrase:
            raise ValueError("A phrase needs at least one id")

        def find_matches(shard: Shard, shard_start: int) -> dict:
            rarest_index = min(
                range(len(phrase)), key=lambda index: shard.matrix.count(phrase[index])
            )
            positions = shard.matrix.find(phrase[rarest_index]) - rarest_index
            positions = positions[positions >= 0]
            doc_ends = shard.bounds[
                np.searchsorted(shard.bounds, positions, side="right")
            ]
            positions = positions[positions + len(phrase) <= doc_ends]
            for index, token_id in enumerate(phrase):
                if index != rarest_index:
                    positions = positions[
                        shard.matrix.access(positions + index) == token_id
                    ]
            doc_indices = np.searchsorted(shard.bounds, positions, side="right") - 1
            offsets = positions - shard.bounds[doc_indices]
            return {
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": offsets,
                "position": shard_start + positions,
            }

        return self._ask(
            self.manifest, find_matches, "doc_id bigint, offset bigint, position bigint"
        )

    def _ask(
        self, shards: DataFrame, query_fn: Callable[[Shard, int], dict], schema: str
    ) -> DataFrame:
        filesystem, directory = self._location

        def query_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with filesystem.open_input_stream(
                    f"{directory}/{entry['file']}"
                ) as stream:
                    shard = Shard.from_bytes(stream.read())
                yield pa.record_batch(query_fn(shard, entry["start"]))

        return spread(shards.select("file", "start"), "file").mapInArrow(
            query_shards, schema
        )
