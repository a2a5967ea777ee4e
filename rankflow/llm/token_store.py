"""On-disk token ID storage, with each document compressed separately using a shared dictionary.

One frame per document allows random access, but short frames compress poorly on their own. A Zstandard
dictionary trained on a sample supplies the common token sequences and their statistics.

A store is a directory containing:

- ``dictionary.zdict``: the compression dictionary.
- ``data/*.zst``: frames in ascending ``doc_id`` order, each holding little-endian 16-bit or 32-bit token IDs.
- ``index/``: a Parquet table with each document's file, offset and size.
- ``store.json``: the token ID dtype, the dictionary's SHA-256 and each file's starting token offset. It is written
  last as a commit marker, so a store without it is incomplete.

Each task attempt writes a uniquely named file, and only files referenced by the index are read, so failed or
retried tasks cannot corrupt a store.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.functions.columns import nested_literal
from rankflow.llm.arrays import to_binary_array, lengths_to_offsets, run_offsets
from rankflow.llm.files import open_output_file, open_input_file
from rankflow.llm.sampling import sample_by_hash
from rankflow.llm.tasks import Batches, chunk_batches, select_id_and_text, map_batches
from rankflow.llm.tokenizer import ID_TYPE, TextEncoder
from rankflow.sources.filesystem import Location
from rankflow.sources.sinks import require_paths_absent

INDEX_SCHEMA = "doc_id long, part int, file string, offset long, size long, ids_before long, n_tokens long"
# Maximum tokens per dictionary training sample; long documents compress well without a dictionary.
EXCERPT_IDS = 1024
IDS_PER_READ = 2**21


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    *,
    end_id: int = 0,
    dictionary_bytes: int = 2**16,
    sample_documents: int = 2_000,
    level: int = 3,
) -> None:
    """Tokenize each text, append ``end_id`` and write the token IDs to a new store at ``path``.

    The dictionary is trained on the ``sample_documents`` documents with the lowest ``doc_id`` hashes. A null or
    empty text is stored as just ``end_id``, and long texts still use a single frame. Null document IDs sort first;
    rows with duplicate IDs are all stored, ordered by text. Empty input produces an empty store. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    texts_df = select_id_and_text(docs)
    path = Location(spark, path).qualified()
    require_paths_absent(spark, path)
    id_type = (
        "<u2"
        if max(TextEncoder(tokenizer).vocabulary_size - 1, end_id) < 2**16
        else "<u4"
    )
    serialize = partial(_encode_batches, tokenizer, end_id, id_type)
    dictionary = _train_dictionary(
        texts_df, serialize, sample_documents, dictionary_bytes, level
    )
    with open_output_file(f"{path}/dictionary.zdict") as file:
        file.write(dictionary)

    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    map_batches(
        sorted_df,
        partial(_write_partition, path, serialize, dictionary, level),
        INDEX_SCHEMA,
    ).write.parquet(f"{path}/index")

    token_counts = dict(
        _read_index(spark, path).groupBy("part").sum("n_tokens").collect()
    )
    partition_offsets = lengths_to_offsets(
        [
            token_counts.get(partition_id, 0)
            for partition_id in range(max(token_counts, default=0))
        ]
    )
    metadata = {
        "id_type": id_type,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "starts": partition_offsets.tolist(),
    }
    Location(spark, f"{path}/store.json").publish_line(json.dumps(metadata))


def read_token_store(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read documents from a token store. If ``doc_ids`` is given, only those documents' frames are read.

    Returns the columns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit integers). Raises ``ValueError`` if the dictionary does not match its checksum.
    """
    path = Location(spark, path).qualified()
    with open_input_file(f"{path}/store.json") as metadata_file, open_input_file(
        f"{path}/dictionary.zdict"
    ) as dictionary_file:
        metadata = json.loads(metadata_file.read())
        dictionary = dictionary_file.read()
    if hashlib.sha256(dictionary).hexdigest() != metadata["dictionary_sha256"]:
        raise ValueError(
            f"The dictionary in {path} is not the one that the store was written with"
        )
    index_df = _read_index(spark, path)
    if doc_ids is not None:
        index_df = index_df.filter(F.col("doc_id").isin(list(doc_ids)))
    token_offset = F.get(
        nested_literal(metadata["starts"], "array<bigint>"), "part"
    ) + F.col("ids_before")
    entries_df = index_df.select(
        "doc_id", token_offset.alias("start"), "n_tokens", "file", "offset", "size"
    )
    read_partition = partial(
        _read_frames, path, dictionary, np.dtype(metadata["id_type"])
    )
    return map_batches(
        entries_df, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")


@lru_cache(maxsize=1)
def _get_encoder(tokenizer: str) -> TextEncoder:
    """Return an encoder shared across a worker's tasks, since one partition is too small to warm its word cache."""
    return TextEncoder(tokenizer)


def _encode_batches(
    tokenizer: str, end_id: int, id_type: str, batches: Batches
) -> Iterator[tuple[pa.Array, list]]:
    """For each chunk, yield the document IDs and one array of token IDs per document."""
    for chunk in chunk_batches(batches):
        ids, offsets = _get_encoder(tokenizer).encode(chunk["text"], end_id)
        yield chunk["doc_id"], np.split(ids.astype(id_type), offsets[1:-1])


def _train_dictionary(
    texts_df: DataFrame,
    serialize: partial,
    sample_documents: int,
    dictionary_bytes: int,
    level: int,
) -> bytes:
    def encode_samples(batches: Batches) -> Batches:
        for _, encoded in serialize(batches):
            yield pa.record_batch(
                {"ids": [ids[:EXCERPT_IDS].tobytes() for ids in encoded]}
            )

    sample_ids_df = sample_by_hash(
        texts_df.select("doc_id"),
        F.xxhash64("doc_id"),
        sample_documents,
        texts_df.count(),
    )
    samples_df = map_batches(
        texts_df.join(F.broadcast(sample_ids_df), "doc_id", "left_semi"),
        encode_samples,
        "ids binary",
    )
    samples = [
        bytes(row.ids)
        for row in samples_df.orderBy(F.xxhash64("ids"))
        .limit(sample_documents)
        .collect()
    ]
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, samples, k=256, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data. Fall back to raw content, which Zstandard also accepts as a dictionary.
        return b"".join([bytes(8), *samples])[:dictionary_bytes]


def _write_partition(
    path: str, serialize: partial, dictionary: bytes, level: int, batches: Batches
) -> Batches:
    """Write a partition's documents to a single file and yield their index rows."""
    chunks = serialize(batches)
    if (first_chunk := next(chunks, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    ids_before = 0
    file_name = f"{partition_id:07d}-{uuid.uuid4().hex[:12]}.zst"
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    with open_output_file(f"{path}/data/{file_name}") as file:
        for doc_ids, documents in chain([first_chunk], chunks):
            frames = [compressor.compress(ids.tobytes()) for ids in documents]
            byte_offsets = file.tell() + lengths_to_offsets(
                [len(frame) for frame in frames]
            )
            token_offsets = ids_before + lengths_to_offsets(
                [len(ids) for ids in documents]
            )
            file.write(b"".join(frames))
            ids_before = token_offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "part": np.full(len(frames), partition_id, np.int32),
                    "file": pa.repeat(file_name, len(frames)),
                    "offset": byte_offsets[:-1],
                    "size": np.diff(byte_offsets),
                    "ids_before": token_offsets[:-1],
                    "n_tokens": np.diff(token_offsets),
                }
            )


def _read_frames(
    path: str, dictionary: bytes, id_type: np.dtype, batches: Batches
) -> Batches:
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))

    def read_documents(entries: pa.RecordBatch) -> Iterator[bytes]:
        frame_locations = zip(
            *(entries[column].to_pylist() for column in ("file", "offset", "size"))
        )
        for file_name, frames in groupby(frame_locations, itemgetter(0)):
            with open_input_file(f"{path}/data/{file_name}") as file:
                yield from (
                    decompressor.decompress(file.read_at(size, offset))
                    for _, offset, size in frames
                )

    for batch in batches:
        for start, stop in pairwise(
            run_offsets(np.cumsum(batch["n_tokens"]) // IDS_PER_READ)
        ):
            entries = batch.slice(start, stop - start)
            documents = list(read_documents(entries))
            token_offsets = lengths_to_offsets(
                [len(document) // id_type.itemsize for document in documents]
            )
            ids = to_binary_array(
                np.frombuffer(b"".join(documents), id_type).astype(ID_TYPE),
                token_offsets,
            )
            columns = [entries["doc_id"], entries["start"], np.diff(token_offsets), ids]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
