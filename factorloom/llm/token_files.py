"""Store a tokenized corpus as compact binary files with random access to any token range.

The output directory contains ``files/*.pfor`` and a Parquet table ``manifest`` that lists them in
document order. Each file is self-contained and little-endian, with the following layout:

1. the concatenated token ids, encoded as :mod:`~factorloom.llm.frame_blocks` blocks;
2. the block index: each block's offset in 32-bit words, followed by the total word count;
3. the document ids;
4. the document index: each document's token offset, followed by the total token count;
5. a footer with the block count, document count, number of leading documents with a null id,
   and the magic bytes.

All integers in sections 2 to 5 are 64-bit.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.arguments import require_at_least
from factorloom.functions.arrow import prepare_worker, to_blobs
from factorloom.llm.arrays import bounded_slices, offsets
from factorloom.llm.batches import (
    repartition_round_robin,
    get_id_column,
    get_text_column,
    iter_text_slices,
)
from factorloom.llm.frame_blocks import BLOCK_VALUES, WORD, decode_blocks, encode_blocks
from factorloom.llm.storage import (
    TaskFile,
    create_output_dir,
    open_file,
    resolve_task_uri,
)
from factorloom.llm.tokenization import TextEncoder, broadcast_encoder
from factorloom.plans.lineage import materialize, write_table
from factorloom.plans.skew import add_group_position, add_preceding_sum
from factorloom.sources.filesystem import child

_MAGIC = b"PFORIDS1"
_FOOTER_FORMAT = "<qqq8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_LONG = np.dtype("<i8")
_FILE_STATS_SCHEMA = (
    "file string, first_id long, last_id long, n_docs long, n_tokens long, n_bytes long"
)
_MANIFEST_SCHEMA = f"{_FILE_STATS_SCHEMA}, start long, number long"
# Batch sizes for tokenization (bytes of text) and block encoding (tokens).
_TEXT_BYTES = 2**22
_ENCODE_BATCH_TOKENS = 2**18


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    *,
    end_id: int,
    percentile: float = 90.0,
    file_tokens: int = 2**26,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize the documents, append ``end_id`` to each, and write to the new directory ``path``.

    Documents are sorted by integer id, ascending with nulls first, and ties are broken by a hash
    of the text. Duplicate rows are preserved. A null or empty text encodes to just ``end_id``,
    an empty input produces no token files, and other columns are ignored.

    Sorting takes one shuffle, after which each task streams its range partition to files.

    Args:
        tokenizer: path to a ``tokenizers`` JSON file.
        percentile: percentage of a block's token ids that must fit its bit width.
        file_tokens: token count at which a task rolls over to a new file.

    Returns:
        The manifest, with each file's name, ``number``, id range, sizes and ``start`` token offset.
    """
    require_at_least(1, file_tokens=file_tokens)
    if not 0 < percentile <= 100:
        raise ValueError(
            f"percentile must be above 0 and at most 100, not {percentile}"
        )
    texts = docs.select(
        get_id_column(docs, id_col).alias("id"),
        get_text_column(docs, text_col).alias("text"),
    )
    encoder = broadcast_encoder(docs.sparkSession, tokenizer, end_id)
    output_dir = create_output_dir(docs.sparkSession, path, "files")

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _tokenize_batches(batches, encoder.value, file_tokens)
        for file_index, chunk in enumerate(chunks):
            writer = _TokenFileWriter(
                TaskFile(output_dir, file_index, ".pfor"), percentile
            )
            writer.add(*chunk)
            while writer.tokens < file_tokens and (chunk := next(chunks, None)):
                writer.add(*chunk)
            yield writer.close()

    file_stats = materialize(
        texts.orderBy("id", F.xxhash64("text")).mapInArrow(
            write_partition, _FILE_STATS_SCHEMA
        )
    )
    manifest = file_stats.withColumn("corpus", F.lit(0))
    manifest = add_preceding_sum(
        manifest, F.col("n_tokens"), ["corpus"], ["file"], "start"
    )
    manifest = add_group_position(manifest, ["corpus"], ["file"], "number")
    return write_table(manifest.drop("corpus"), child(path, "manifest"))


def read_token_files(
    spark: SparkSession, path: str, id_col: str = "doc_id"
) -> DataFrame:
    """Read token files into one row per document: ``id_col``, ``start``, ``n_tokens``, ``ids``.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds its token ids as
    little-endian unsigned 32-bit integers.
    """
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(child(path, "manifest"))
    files = manifest.selectExpr("file", "start", "int(number) AS number")
    input_dir = resolve_task_uri(spark, child(path, "files"))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prepare_worker()
        for batch in batches:
            for entry in batch.to_pylist():
                with open_file(input_dir, entry["file"]) as source:
                    yield from TokenFile(source).documents(entry["start"])

    return (
        repartition_round_robin(files, "number", files.count())
        .mapInArrow(read_partition, "id long, start long, n_tokens long, ids binary")
        .withColumnRenamed("id", id_col)
    )


class TokenFile:
    """Random-access reader for an open token file, suitable for training data loaders.

    Attributes:
        doc_ids: the ids of the documents in the file.
        doc_bounds: each document's token offset, followed by the total token count.
    """

    def __init__(self, source: pa.NativeFile):
        self._source = source
        footer_start = source.size() - _FOOTER_BYTES
        footer = (
            source.read_at(_FOOTER_BYTES, footer_start) if footer_start >= 0 else b""
        )
        if not footer.endswith(_MAGIC):
            raise ValueError("the file is cut off or is no token file")
        n_blocks, n_docs, n_null_ids, _ = struct.unpack(_FOOTER_FORMAT, footer)
        index_bytes = _LONG.itemsize * (n_blocks + 2 * n_docs + 2)
        indexes = np.frombuffer(
            source.read_at(index_bytes, footer_start - index_bytes), _LONG
        )
        self._block_starts, doc_ids, self.doc_bounds = np.split(
            indexes, [n_blocks + 1, -(n_docs + 1)]
        )
        self.doc_ids = pa.array(doc_ids, mask=np.arange(n_docs) < n_null_ids)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.doc_bounds[-1]:
            raise IndexError(f"the file has no tokens from {start} to {stop}")
        first_block, offset_in_block = divmod(start, BLOCK_VALUES)
        starts = self._block_starts[first_block : -(-stop // BLOCK_VALUES) + 1]
        byte_start = WORD.itemsize * int(starts[0])
        byte_end = WORD.itemsize * int(starts[-1])
        words = np.frombuffer(
            self._source.read_at(byte_end - byte_start, byte_start), WORD
        )
        return decode_blocks(words, starts[:-1] - starts[0])[
            offset_in_block : offset_in_block + stop - start
        ]

    def documents(self, token_offset: int) -> Iterator[pa.RecordBatch]:
        """Yield all documents as record batches of ``(id, start, n_tokens, ids)``."""
        lengths = np.diff(self.doc_bounds)
        for doc_slice in bounded_slices(lengths, _ENCODE_BATCH_TOKENS):
            token_ids = self.tokens(
                self.doc_bounds[doc_slice.start], self.doc_bounds[doc_slice.stop]
            )
            yield pa.record_batch(
                {
                    "id": self.doc_ids[doc_slice],
                    "start": token_offset + self.doc_bounds[doc_slice],
                    "n_tokens": lengths[doc_slice],
                    "ids": to_blobs(token_ids, lengths[doc_slice]),
                }
            )


class _TokenFileWriter:
    """Streams full blocks to a file, buffering only the indexes and a partial block until close."""

    def __init__(self, file: TaskFile, percentile: float):
        self._file, self._percentile = file, percentile
        self._waiting = np.empty(0, WORD)
        self._block_starts: list[np.ndarray] = []
        self._doc_ids: list[pa.Array] = []
        self._lengths: list[np.ndarray] = []
        self.tokens = 0

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        self._doc_ids.append(
            doc_ids.take(np.arange(len(doc_ids)))
        )  # Copy: a slice would keep its batch in memory
        self._lengths.append(lengths)
        self.tokens += len(token_ids)
        token_ids = np.concatenate([self._waiting, token_ids])
        full_blocks, self._waiting = np.split(
            token_ids, [len(token_ids) - len(token_ids) % BLOCK_VALUES]
        )
        self._write_blocks(full_blocks)

    def close(self) -> pa.RecordBatch:
        """Finalize the file and return its manifest row."""
        self._write_blocks(self._waiting)
        doc_ids = pa.concat_arrays(self._doc_ids)
        block_starts = np.concatenate(
            [*self._block_starts, [self._file.size // WORD.itemsize]]
        )
        doc_bounds = offsets(np.concatenate(self._lengths))
        for index in (block_starts, doc_ids.fill_null(0).to_numpy(), doc_bounds):
            self._file.write(index.astype(_LONG).tobytes())
        n_blocks = len(block_starts) - 1
        self._file.write(
            struct.pack(
                _FOOTER_FORMAT, n_blocks, len(doc_ids), doc_ids.null_count, _MAGIC
            )
        )
        return pa.record_batch(
            {
                "file": [self._file.publish()],
                "first_id": doc_ids[:1],
                "last_id": doc_ids[-1:],
                "n_docs": [len(doc_ids)],
                "n_tokens": [self.tokens],
                "n_bytes": [self._file.size],
            }
        )

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        for start in range(0, len(token_ids), _ENCODE_BATCH_TOKENS):
            words, starts = encode_blocks(
                token_ids[start : start + _ENCODE_BATCH_TOKENS], self._percentile
            )
            self._block_starts.append(starts[:-1] + self._file.size // WORD.itemsize)
            self._file.write(words.tobytes())


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, file_tokens: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield document ids, token ids and token counts for each size-limited chunk of text."""
    for batch in batches:
        row_offset = 0
        for texts in iter_text_slices(batch["text"], min(_TEXT_BYTES, file_tokens)):
            yield batch["id"].slice(row_offset, len(texts)), *encoder.encode(texts)
            row_offset += len(texts)
