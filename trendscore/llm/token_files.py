"""Read and write token ids as bit-packed binary files on the executors.

A folder contains shards in ascending document order and a Parquet ``manifest`` table, which is written last and
serves as the completion marker. Shard layout (all little-endian)::

    blocks          BLOCK_TOKENS ids each (the last may have fewer), ``bits`` bits per id, least significant first
    block offsets   int64 byte offsets, one per block plus an end offset
    token offsets   int64 offsets into the token ids, one per document plus an end offset
    document ids    int64; the first ``null_ids`` entries represent null
    footer          magic, bits, block size, document count, null_ids, token count
"""

import struct
from collections.abc import Iterable, Iterator
from itertools import chain, count
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from trendscore.llm.encoding import ID_TYPE, DocumentEncoder
from trendscore.llm.frames import Columns, map_batches, slice_batches
from trendscore.llm.ragged import as_binary, lengths_to_offsets
from trendscore.operators.skew import get_shuffle_parallelism
from trendscore.sources.files import Folder
from trendscore.sources.scratch import releasing_shuffles

BLOCK_TOKENS = 4096

_MAGIC = b"TOKBITS1"
_FOOTER = struct.Struct("<8s5q")
_SLICE_BYTES = 4 << 20
_TOKENS_PER_READ = 1 << 21


def pack_bits(ids: np.ndarray, bit_width: int) -> np.ndarray:
    """Bit-pack ids into bytes. Eight ids fill ``bit_width`` bytes, so shifts are vectorized across groups of eight."""
    groups = np.append(ids, np.zeros(-len(ids) % 8, ids.dtype)).reshape(-1, 8)
    packed = np.zeros((len(groups), bit_width), np.uint8)
    for slot in range(8):
        byte_offset, shift = divmod(slot * bit_width, 8)
        shifted = groups[:, slot].astype(np.uint64) << shift
        for byte in range((shift + bit_width + 7) // 8):
            packed[:, byte_offset + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.ravel()[: (len(ids) * bit_width + 7) // 8]


def unpack_bits(data: bytes, bit_width: int, num_ids: int) -> np.ndarray:
    """Unpack the first ``num_ids`` ids from bytes produced by ``pack_bits``."""
    ids = np.empty(((num_ids + 7) // 8, 8), ID_TYPE)
    padded = bytes(data) + bytes(bit_width + 8)
    for slot in range(8):
        byte_offset, shift = divmod(slot * bit_width, 8)
        ids[:, slot] = (
            np.ndarray(len(ids), "<u8", padded, byte_offset, (bit_width,)) >> shift
            & (1 << bit_width) - 1
        )
    return ids.ravel()[:num_ids]


class TokenShard:
    """Random-access reader for one shard, used as a context manager. Only the requested blocks are read."""

    def __init__(self, path: str):
        filesystem, file_path = _resolve_filesystem(path)
        self._file = filesystem.open_input_file(file_path)
        footer_offset = self._file.size() - _FOOTER.size
        footer = self._file.read_at(_FOOTER.size, max(footer_offset, 0))
        if footer_offset < 0 or not footer.startswith(_MAGIC):
            raise ValueError(f"{path} is not a complete token shard")
        _, self.bits, self._block, num_docs, num_null_ids, self.n_tokens = (
            _FOOTER.unpack(footer)
        )
        section_lengths = [-(-self.n_tokens // self._block) + 1, num_docs + 1, num_docs]
        index = np.frombuffer(
            self._file.read_at(
                8 * sum(section_lengths), footer_offset - 8 * sum(section_lengths)
            ),
            "<i8",
        )
        self._block_offsets, self.token_offsets, doc_ids = np.split(
            index, np.cumsum(section_lengths[:-1])
        )
        self.doc_ids = pa.array(doc_ids, mask=np.arange(num_docs) < num_null_ids)

    def __enter__(self) -> "TokenShard":
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the shard's token ids in the range ``[start, end)``."""
        if not 0 <= start <= end <= self.n_tokens:
            raise IndexError(
                f"{start}:{end} is not within the shard's {self.n_tokens} tokens"
            )
        first_block, offset_in_block = divmod(start, self._block)
        byte_start, byte_end = self._block_offsets[
            [first_block, -(-end // self._block)]
        ]
        return unpack_bits(
            self._file.read_at(byte_end - byte_start, byte_start),
            self.bits,
            offset_in_block + end - start,
        )[offset_in_block:]

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index`` in this shard."""
        return self.tokens(*self.token_offsets[index : index + 2])


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: DocumentEncoder,
    *,
    shard_tokens: int = 1 << 26,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize full texts into a new ``folder`` accessible to executors through PyArrow (mounted, HDFS, S3 or GCS).

    Token ids use the minimum bit width for the vocabulary. Documents are sorted by integer id, nulls first, then by
    text hash; duplicate rows are all written. Null texts are treated as empty. Shards roll over at a document boundary
    after reaching ``shard_tokens``. Each shard is renamed to its final path only when complete, so a retried task
    just overwrites its own output. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    target.create()
    uri = target.uri
    bit_width = max(encoder.largest_id.bit_length(), 1)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        encoded_batches = (
            (batch["doc_id"], *encoder.encode(batch["text"]))
            for batch in slice_batches(batches, "text", _SLICE_BYTES)
        )
        for shard_idx, first_batch in zip(count(), encoded_batches):
            file_name = f"shard-{partition_id:07d}-{shard_idx:05d}.bin"
            num_docs, num_tokens = _write_shard(
                uri,
                file_name,
                chain([first_batch], encoded_batches),
                bit_width,
                shard_tokens,
            )
            yield [file_name], [num_docs], [num_tokens]

    texts = docs.select(col(id_col).cast("long"), col(text_col).cast("string")).toDF(
        "doc_id", "text"
    )
    # Including the input partition id lets heavily duplicated rows spread across several range partitions.
    keyed_texts = texts.withColumns(
        {"variant": xxhash64("text"), "origin": spark_partition_id()}
    )
    sorted_texts = keyed_texts.repartitionByRange(
        "doc_id", "variant", "origin"
    ).sortWithinPartitions("doc_id", "variant")
    shards = map_batches(
        sorted_texts.select("doc_id", "text"),
        write_partition,
        "file string, n_docs long, n_tokens long",
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    with releasing_shuffles(spark):
        shards.withColumn("start", start_offset).write.parquet(f"{uri}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (little-endian uint32)."""
    uri = Folder(spark, folder).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenShard(f"{uri}/{entry['file']}") as shard:
                chunk_ids = shard.token_offsets[:-1] // _TOKENS_PER_READ
                boundaries = [
                    0,
                    *(np.flatnonzero(np.diff(chunk_ids)) + 1),
                    len(chunk_ids),
                ]
                for start, end in zip(boundaries, boundaries[1:]):
                    offsets = shard.token_offsets[start : end + 1]
                    token_ids = as_binary(
                        shard.tokens(offsets[0], offsets[-1]), offsets - offsets[0]
                    )
                    yield shard.doc_ids[start:end], entry["start"] + offsets[
                        :-1
                    ], np.diff(offsets), token_ids

    shards = (
        spark.read.parquet(f"{uri}/manifest")
        .select("file", "start")
        .repartition(get_shuffle_parallelism(spark))
    )
    return map_batches(
        shards, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_shard(
    folder: str,
    file_name: str,
    encoded_batches: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
    bit_width: int,
    shard_tokens: int,
) -> tuple[int, int]:
    """Stream documents into a shard until it is full or the input is exhausted. Return document and token counts."""
    filesystem, folder = _resolve_filesystem(folder)
    temp_path = f"{folder}/.draft-{uuid4().hex}"
    doc_id_chunks = []
    doc_lengths = []
    num_tokens = 0
    buffer = np.empty(0, ID_TYPE)
    with filesystem.open_output_stream(temp_path) as file:
        for doc_ids, token_ids, offsets in encoded_batches:
            doc_id_chunks.append(doc_ids)
            doc_lengths.append(np.diff(offsets))
            num_tokens += len(token_ids)
            buffer = np.append(buffer, token_ids)
            full_blocks, buffer = np.split(
                buffer, [len(buffer) - num_tokens % BLOCK_TOKENS]
            )
            file.write(pack_bits(full_blocks, bit_width))
            if num_tokens >= shard_tokens:
                break
        file.write(pack_bits(buffer, bit_width))
        block_offsets = np.append(
            np.arange(0, num_tokens, BLOCK_TOKENS) * bit_width // 8, file.tell()
        )
        doc_ids = pa.concat_arrays(doc_id_chunks)
        index = np.concatenate(
            [
                block_offsets,
                lengths_to_offsets(np.concatenate(doc_lengths)),
                doc_ids.fill_null(0).to_numpy(),
            ]
        )
        file.write(index.astype("<i8").tobytes())
        file.write(
            _FOOTER.pack(
                _MAGIC,
                bit_width,
                BLOCK_TOKENS,
                len(doc_ids),
                doc_ids.null_count,
                num_tokens,
            )
        )
    filesystem.move(temp_path, f"{folder}/{file_name}")
    return len(doc_ids), num_tokens


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to a PyArrow filesystem and path."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), path.removeprefix("file:")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
