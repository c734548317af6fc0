"""A compressed store of token ids with random access by document.

Directory layout::

    dictionary-<hash>.zdict   a Zstandard dictionary, trained on serialised id arrays
    frames/*.zst              one frame per document, concatenated in ascending ``doc_id`` order
    index/                    Parquet, one row per document

Short documents compress poorly on their own, so all frames use a shared dictionary. A frame holds
little-endian ids of ``id_bytes`` bytes each. The index has ``doc_id``, ``start`` (the global token
offset), ``n_tokens``, and the metadata needed to read the frame: ``file``, ``offset``, ``length``,
``id_bytes`` and ``dictionary_hash``. The index is written last, and only the files it references
belong to the store, so orphan files from a lost executor are harmless.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from kerbflow.llm.ragged import Ragged, slice_by_budget
from kerbflow.llm.sampling import sample_texts
from kerbflow.llm.tasks import (
    Columns,
    chunked_udf,
    chunk_slices,
    select_id_and_text,
    map_batches,
    broadcast_model,
    materialize,
)
from kerbflow.llm.tokenizer import TOKENIZER_CHUNK_BYTES, ChunkTokenizer
from kerbflow.session import task_count
from kerbflow.sources.location import Location

_INDEX_SCHEMA = "doc_id long, part int, start long, n_tokens long, file string, offset long, length long"
_IDS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class TokenStore:
    """A token store at ``path``, which Spark and PyArrow must be able to reach from every executor."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        dictionary_bytes: int = 112_640,
        sample_rows: int = 2_000,
        sample_bytes: int = 8_000_000,
        level: int = 3,
    ) -> None:
        """Tokenize each document, append ``end_id`` and write the ids. The path must be new or empty.

        The dictionary is trained on about ``sample_rows`` texts, capped at ``sample_bytes`` in
        total. A null or empty text is stored as just the end id. No rows are dropped: null ids sort
        first, and rows with duplicate ids are ordered by text hash. Empty input produces an empty
        store. Other columns are ignored.
        """
        root = Location(self.spark, self.path)
        if root.names():
            raise FileExistsError(f"{self.path} is not empty")
        (root / "frames").make_folder()
        texts = select_id_and_text(docs)
        serializer = _Serializer(ChunkTokenizer(tokenizer_path), end_id)
        serializer_bc = broadcast_model(self.spark, serializer)
        sample = sample_texts(texts, sample_rows, sample_bytes)
        dictionary = _train_dictionary(sample, serializer_bc, dictionary_bytes)
        files = _StoreFiles(root.uri())
        dictionary_hash = files.write_dictionary(dictionary)

        def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            compression_dict = zstandard.ZstdCompressionDict(dictionary)
            compressor = zstandard.ZstdCompressor(
                level, compression_dict, write_checksum=True
            )
            return files.write_frames(batches, serializer_bc.value, compressor)

        # Use the input partition id as the last key so range partitioning can split duplicate rows.
        tiebreakers = {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
        partitioned_df = texts.withColumns(tiebreakers).repartitionByRange(
            "doc_id", *tiebreakers
        )
        sorted_df = partitioned_df.sortWithinPartitions("doc_id", *tiebreakers)
        index_df = materialize(
            map_batches(
                sorted_df.select("doc_id", "text"), write_partition, _INDEX_SCHEMA
            )
        )
        metadata_cols = {
            "id_bytes": lit(serializer.id_bytes),
            "dictionary_hash": lit(dictionary_hash),
        }
        _with_global_starts(index_df).withColumns(metadata_cols).write.parquet(
            (root / "index").path
        )

    def index(self) -> DataFrame:
        """Load the index. Filter it and pass it to ``read`` to fetch a subset of documents."""
        return self.spark.read.parquet(f"{self.path}/index")

    def read(self, entries: DataFrame | None = None, packed: bool = False) -> DataFrame:
        """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for index entries (default: all).

        ``ids`` is an array or, if ``packed``, a binary of little-endian unsigned 32-bit integers.
        A corrupt frame or dictionary fails the job.
        """
        files = _StoreFiles(Location(self.spark, self.path).uri())

        def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for chunk in slice_by_budget(
                    batch["n_tokens"].to_numpy(), _IDS_PER_BATCH
                ):
                    ids = files.read_frames(batch[chunk].to_pylist())
                    yield {
                        "doc_id": batch["doc_id"][chunk],
                        "start": batch["start"][chunk],
                        "n_tokens": ids.sizes,
                        "ids": ids.to_bytes() if packed else ids.to_lists(),
                    }

        # Repartition: the index is far smaller than the frames, so its splits yield too few tasks.
        entries = self.index() if entries is None else entries
        partitioned_df = entries.repartition(task_count(self.spark), "file")
        ids_type = "binary" if packed else "array<int>"
        schema = f"doc_id long, start long, n_tokens long, ids {ids_type}"
        return map_batches(
            partitioned_df.sortWithinPartitions("file", "offset"),
            read_partition,
            schema,
        )


@dataclass(frozen=True)
class _Serializer:
    tokenizer: ChunkTokenizer
    end_id: int

    @property
    def id_bytes(self) -> int:
        return (
            2 if max(self.tokenizer.vocabulary_size - 1, self.end_id) < 1 << 16 else 4
        )

    def serialize(self, texts: pa.Array) -> Ragged:
        ids = self.tokenizer.encode(texts)
        terminated_ids = np.insert(
            ids.values.astype(f"<u{self.id_bytes}"), ids.offsets[1:], self.end_id
        )
        return Ragged.of_sizes(terminated_ids, ids.sizes + 1)


def _train_dictionary(
    sample: DataFrame, serializer_bc: Broadcast, max_bytes: int
) -> bytes:
    serialize_udf = chunked_udf(
        lambda chunk: serializer_bc.value.serialize(chunk).to_bytes(), "binary"
    )
    serialized_docs = (
        sample.select(serialize_udf("text")).toArrow().column(0).to_pylist()
    )
    try:
        return zstandard.train_dictionary(
            max_bytes, serialized_docs, k=256, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few documents. Fall back to their raw bytes as the dictionary.
        return b"".join(serialized_docs)[-max_bytes:]


def _with_global_starts(index_df: DataFrame) -> DataFrame:
    """Convert ``start`` to a global offset. The running sum processes only one row per partition."""
    partition_totals = index_df.groupBy("part").agg(F.sum("n_tokens").alias("ids"))
    partition_offset = F.sum("ids").over(Window.orderBy("part")) - col("ids")
    joined_df = index_df.join(
        materialize(partition_totals.select("part", partition_offset.alias("before"))),
        "part",
    )
    return joined_df.withColumn("start", col("start") + col("before")).drop(
        "part", "before"
    )


@dataclass(frozen=True)
class _StoreFiles:
    """Reads and writes a store's dictionary and frame files. Usable from executor tasks."""

    uri: str

    def write_dictionary(self, dictionary: bytes) -> str:
        digest = hashlib.sha256(dictionary).hexdigest()
        fs, path = self._locate(f"dictionary-{digest}.zdict")
        with fs.open_output_stream(path) as file:
            file.write(dictionary)
        return digest

    def read_dictionary(self, digest: str) -> zstandard.ZstdCompressionDict:
        fs, path = self._locate(f"dictionary-{digest}.zdict")
        with fs.open_input_file(path) as file:
            dictionary = file.read()
        if hashlib.sha256(dictionary).hexdigest() != digest:
            raise ValueError(
                f"{path} is not the dictionary that the frames were written with"
            )
        return zstandard.ZstdCompressionDict(dictionary)

    def write_frames(
        self,
        batches: Iterator[pa.RecordBatch],
        serializer: _Serializer,
        compressor: zstandard.ZstdCompressor,
    ) -> Iterator[Columns]:
        """Write one file per batch, named uniquely per task attempt, and yield its index entries."""
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for batch_index, batch in enumerate(batches):
            file_name = (
                f"frames/{partition_id:06d}-{batch_index:05d}-{uuid.uuid4().hex}.zst"
            )
            fs, path = self._locate(file_name)
            with fs.open_output_stream(path, compression=None) as file:
                for chunk in chunk_slices(batch["text"], TOKENIZER_CHUNK_BYTES):
                    ids = serializer.serialize(batch["text"][chunk])
                    frames = [compressor.compress(ids[row]) for row in range(len(ids))]
                    lengths = np.array([len(frame) for frame in frames])
                    yield {
                        "doc_id": batch["doc_id"][chunk],
                        "part": [partition_id] * len(ids),
                        "start": token_offset + ids.offsets[:-1],
                        "n_tokens": ids.sizes,
                        "file": [file_name] * len(ids),
                        "offset": file.tell() + np.cumsum(lengths) - lengths,
                        "length": lengths,
                    }
                    file.write(b"".join(frames))
                    token_offset += len(ids.values)

    def read_frames(self, entries: list[dict]) -> Ragged:
        """Read the token ids for the index entries, fetching contiguous frames in a single read."""
        arrays = []
        for (file_name, digest), group in groupby(
            entries, itemgetter("file", "dictionary_hash")
        ):
            decompress = zstandard.ZstdDecompressor(
                self.read_dictionary(digest)
            ).decompress
            fs, path = self._locate(file_name)
            with fs.open_input_file(path) as file:
                for adjacent_entries in _group_adjacent_entries(list(group)):
                    reader = pa.BufferReader(
                        file.read_at(
                            sum(entry["length"] for entry in adjacent_entries),
                            adjacent_entries[0]["offset"],
                        )
                    )
                    for entry in adjacent_entries:
                        ids = decompress(reader.read(entry["length"]))
                        arrays.append(np.frombuffer(ids, f"<u{entry['id_bytes']}"))
        return Ragged.of_sizes(
            np.concatenate(arrays).astype("<i4"), list(map(len, arrays))
        )

    def _locate(self, file_name: str) -> tuple[FileSystem, str]:
        # Hadoop uses the s3a scheme for S3, while PyArrow expects s3.
        return FileSystem.from_uri(re.sub("^s3a:", "s3:", f"{self.uri}/{file_name}"))


def _group_adjacent_entries(entries: list[dict]) -> list[list[dict]]:
    groups, prev_end = [], None
    for entry in entries:
        if entry["offset"] != prev_end:
            groups.append([])
        groups[-1].append(entry)
        prev_end = entry["offset"] + entry["length"]
    return groups
