"""Read and write token ids as files of length-delimited, checksummed records, indexed for random access.

All numbers are little-endian. A `.records` file is a sequence of

    uint64 length | uint32 masked CRC-32 of the length | payload of that length | uint32 masked CRC-32 of the payload

where a payload is `int64 doc_id | uint8 doc_id non-null flag | uint8 bytes per token id | token ids`. A sidecar
`.index` file stores the `uint64` byte offset and token offset of each record, plus a final entry for the end of file.

Each task attempt writes uniquely named files. Readers only see files listed in the folder's `manifest` table, which is
committed last, so failed or duplicate task attempts are harmless and an interrupted write can be retried.
"""

from __future__ import annotations

import functools
import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.llm import corpus
from geoloom.llm.prefix_sums import with_prefix_sums
from geoloom.llm.scratch import MATERIALIZE_CONF
from geoloom.llm.texts import bounds_of, changes, iter_text_chunks
from geoloom.llm.tokenizer import ENCODE_CHUNK_BYTES, TOKEN_ID_DTYPE, Tokenizer
from geoloom.runtime import storage
from geoloom.runtime.settings import session_defaults
from geoloom.runtime.staging import checkpoint, get_shuffle_partitions
from geoloom.runtime.tasks import Batches, map_batches
from geoloom.sources.snapshots import Snapshots

TARGET_FILE_BYTES = 256 << 20

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_HEAD = struct.Struct("<q?B")
_PAYLOAD_START = _LENGTH.size + _CHECKSUM.size
_READ_BYTES = 4 << 20

# Added to the rotated CRC, as in LevelDB logs, so that data with embedded checksums can itself be checksummed.
_CRC_MASK_DELTA = 0xA282EAD8

_MANIFEST_SCHEMA = "file string, n_records bigint, n_tokens bigint"
_INDEX_SCHEMA = "file string, offset bigint, size bigint, start bigint"
_RECORDS_SCHEMA = "doc_id bigint, start bigint, ids binary"


def write_records(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    folder: str,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Write one record per document, containing its token ids followed by `end_id`, in ascending `doc_id` order.

    Null or empty text produces a record with only `end_id`, and long texts are never split. Null ids sort last.
    Duplicate rows are all written, and rows sharing an id are ordered by text hash. Other columns are ignored. Empty
    input produces an empty dataset. Raises `FileExistsError` if the folder already contains a dataset.
    """
    spark = docs.sparkSession
    folder = storage.qualify_path(spark, folder)
    manifest = _open_manifest(spark, folder)
    if manifest.folders():
        raise FileExistsError(f"{folder} already holds records")
    keyed_docs = docs.select(
        corpus.doc_id(),
        *corpus.build_doc_key(),
        corpus.content().cast("binary").alias("text"),
    )
    sorted_docs = keyed_docs.repartitionByRange(
        *corpus.DOC_KEY_COLUMNS
    ).sortWithinPartitions(*corpus.DOC_KEY_COLUMNS)
    task = functools.partial(
        _write_record_files,
        tokenizer=tokenizer,
        end_id=end_id,
        folder=folder,
        file_bytes=file_bytes,
    )
    with session_defaults(spark, MATERIALIZE_CONF):
        files = checkpoint(map_batches(sorted_docs, task, _MANIFEST_SCHEMA))
    manifest.save(with_prefix_sums(files, [], ["file"], start=F.col("n_tokens")))


def read_records(
    spark: SparkSession, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Return `(doc_id, start, ids)` for each record, where `start` is its token offset within the dataset.

    With a `shuffle_seed`, rows are returned in a reproducible random order. Only the index is sorted, and records are
    then fetched by offset. The job fails on a corrupt record or an uncommitted write.
    """
    folder = storage.qualify_path(spark, folder)
    files = (
        _open_manifest(spark, folder).read().repartition(get_shuffle_partitions(spark))
    )
    if shuffle_seed is None:
        return map_batches(
            files,
            lambda batches: _fetch_records(
                _read_index_entries(batches, folder), folder
            ),
            _RECORDS_SCHEMA,
        )
    entries = map_batches(
        files, functools.partial(_read_index_entries, folder=folder), _INDEX_SCHEMA
    )
    shuffled = entries.orderBy(F.xxhash64(F.lit(shuffle_seed), "start"))
    return map_batches(
        shuffled, functools.partial(_fetch_records, folder=folder), _RECORDS_SCHEMA
    )


def serialize_record(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    """Serialize one record, using two bytes per token id if all fit in `uint16` and four otherwise."""
    width = 2 if token_ids.max(initial=0) < 1 << 16 else 4
    payload = (
        _HEAD.pack(doc_id or 0, doc_id is not None, width)
        + token_ids.astype(f"<u{width}").tobytes()
    )
    length = _LENGTH.pack(len(payload))
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def parse_record(record: bytes) -> tuple[int | None, np.ndarray]:
    """Return a record's `doc_id` and token ids. Raises `ValueError` if its length or either checksum is invalid."""
    length = record[: _LENGTH.size]
    payload = record[_PAYLOAD_START : -_CHECKSUM.size]
    if record[_LENGTH.size : _PAYLOAD_START] != _masked_checksum(
        length
    ) or length != _LENGTH.pack(len(payload)):
        raise ValueError("A record's length is damaged")
    if record[-_CHECKSUM.size :] != _masked_checksum(payload):
        raise ValueError("A record's payload is damaged")
    doc_id, has_id, width = _HEAD.unpack_from(payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{width}", offset=_HEAD.size
    ).astype(TOKEN_ID_DTYPE)


def _open_manifest(spark: SparkSession, folder: str) -> Snapshots:
    return Snapshots(spark, f"{folder}/manifest")


def _masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return _CHECKSUM.pack(((crc >> 15 | crc << 17) + _CRC_MASK_DELTA) & 0xFFFFFFFF)


def _write_record_files(
    batches: Batches, tokenizer: Tokenizer, end_id: int, folder: str, file_bytes: int
) -> Batches:
    filesystem, root = storage.get_arrow_filesystem(folder)
    documents = _tokenize_documents(batches, tokenizer, end_id)
    for file_number, first_doc in enumerate(documents):
        name = f"{TaskContext.get().partitionId():08d}-{file_number:06d}-{storage.unique_token()}"
        filesystem.create_dir(root)
        index = [(0, 0)]
        with filesystem.open_output_stream(
            f"{root}/{name}.records", buffer_size=1 << 20
        ) as stream:
            for doc_id, token_ids in chain([first_doc], documents):
                byte_offset, token_offset = index[-1]
                index.append(
                    (
                        byte_offset + stream.write(serialize_record(doc_id, token_ids)),
                        token_offset + len(token_ids),
                    )
                )
                if index[-1][0] >= file_bytes:
                    break
        with filesystem.open_output_stream(f"{root}/{name}.index") as stream:
            stream.write(np.array(index, "<u8").tobytes())
        yield pa.record_batch(
            {"file": [name], "n_records": [len(index) - 1], "n_tokens": [index[-1][1]]}
        )


def _tokenize_documents(
    batches: Batches, tokenizer: Tokenizer, end_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    for rows, texts in iter_text_chunks(batches, ENCODE_CHUNK_BYTES):
        token_ids, bounds = tokenizer.encode(texts, end_id)
        yield from zip(rows["doc_id"].to_pylist(), np.split(token_ids, bounds[1:-1]))


def _read_index_entries(batches: Batches, folder: str) -> Batches:
    filesystem, root = storage.get_arrow_filesystem(folder)
    for file_info in chain.from_iterable(batch.to_pylist() for batch in batches):
        with filesystem.open_input_stream(
            f"{root}/{file_info['file']}.index"
        ) as stream:
            byte_offsets, token_offsets = (
                np.frombuffer(stream.read(), "<i8").reshape(-1, 2).T
            )
        if (
            len(byte_offsets) != file_info["n_records"] + 1
            or token_offsets[-1] != file_info["n_tokens"]
        ):
            raise ValueError(
                f"The index of {file_info['file']} does not agree with the manifest"
            )
        names = pa.repeat(file_info["file"], file_info["n_records"])
        starts = file_info["start"] + token_offsets[:-1]
        yield pa.record_batch(
            {
                "file": names,
                "offset": byte_offsets[:-1],
                "size": np.diff(byte_offsets),
                "start": starts,
            }
        )


def _fetch_records(entries: Batches, folder: str) -> Batches:
    filesystem, root = storage.get_arrow_filesystem(folder)
    for batch in entries:
        cumulative_bytes = bounds_of(batch["size"].to_numpy())[:-1]
        for first, end in pairwise(
            [*np.flatnonzero(changes(cumulative_bytes // _READ_BYTES)), len(batch)]
        ):
            byte_ranges = list(
                zip(
                    *(
                        batch[name][first:end].to_pylist()
                        for name in ("file", "offset", "size")
                    )
                )
            )
            records_by_range = {}
            for name, file_ranges in groupby(
                sorted(byte_ranges), key=lambda entry: entry[0]
            ):
                with filesystem.open_input_file(f"{root}/{name}.records") as file:
                    records_by_range.update(_read_byte_ranges(file, file_ranges))
            doc_ids, token_arrays = zip(
                *(parse_record(records_by_range[entry]) for entry in byte_ranges)
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "start": batch["start"][first:end],
                    "ids": pa.array(
                        [token_ids.tobytes() for token_ids in token_arrays], pa.binary()
                    ),
                }
            )


def _read_byte_ranges(
    file: pa.NativeFile, byte_ranges: Iterable[tuple[str, int, int]]
) -> Iterator[tuple[tuple, bytes]]:
    """Yield each `(file, offset, size)`, given in offset order, with its bytes. Adjacent reads are coalesced."""
    byte_ranges = list(byte_ranges)
    gap_indices = [
        i
        for i, (prev, curr) in enumerate(pairwise(byte_ranges), 1)
        if prev[1] + prev[2] != curr[1]
    ]
    for first, end in pairwise([0, *gap_indices, len(byte_ranges)]):
        base_offset = byte_ranges[first][1]
        data = file.read_at(
            sum(size for _, _, size in byte_ranges[first:end]), base_offset
        )
        for name, offset, size in byte_ranges[first:end]:
            yield (name, offset, size), data[
                offset - base_offset : offset - base_offset + size
            ]
