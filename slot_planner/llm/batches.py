"""Arrow and NumPy helpers for processing text in size-bounded chunks within a Spark task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from slot_planner.llm.columns import text_or_empty

CHUNK_SIZE = 2 * 1024 * 1024
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Kernel = Callable[[pa.Array], Sequence[pa.Array | np.ndarray]]


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``2 * CHUNK_SIZE`` bytes unless the session already sets a limit.

    Text data fills Spark's default 64 MB batch, and each task holds several copies of it off-heap.
    DataFrames are evaluated lazily, so the setting must remain in effect after this call.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, 2 * CHUNK_SIZE)


def chunks(
    batches: Iterable[pa.RecordBatch], name: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``CHUNK_SIZE`` bytes or elements of column ``name``."""
    for batch in batches:
        if batch.num_rows:
            chunk_ids = get_offsets(batch[name])[:-1] // CHUNK_SIZE
            boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), batch.num_rows]
            yield from (
                batch.slice(start, end - start) for start, end in pairwise(boundaries)
            )


def map_column(table: DataFrame, name: str, kernel: Kernel, schema: str) -> DataFrame:
    """Apply ``kernel`` to a string or array column, replacing it with the output columns defined by ``schema``."""
    configure_arrow_batch_size(table.sparkSession)
    kernel_schema = StructType.fromDDL(schema)
    output_schema = StructType([*table.drop(name).schema, *kernel_schema])

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Python workers are reused, and their allocators retain memory freed by earlier tasks.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
        for chunk in chunks(batches, name):
            yield pa.record_batch(
                [*chunk.drop_columns(name).columns, *kernel(chunk[name])],
                names=output_schema.names,
            )

    return table.mapInArrow(apply_kernel, output_schema)


def map_texts(docs: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Apply ``kernel`` to ``text`` and return ``doc_id`` with the output columns. Null text is treated as empty."""
    return map_column(
        docs.select("doc_id", text_or_empty().alias("text")), "text", kernel, schema
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return byte offsets for a string array or element offsets for a list array, including the end offset."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    return lengths_to_offsets(lengths.fill_null(0).to_numpy())


def get_text_bytes(texts: pa.Array) -> np.ndarray:
    """Return the concatenated bytes of all texts."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    bounds = np.frombuffer(offsets_buffer, np.int64)[
        [texts.offset, texts.offset + len(texts)]
    ]
    return np.frombuffer(data_buffer or b"", np.uint8)[bounds[0] : bounds[1]]


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row as one binary value."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def binary_to_matrix(values: pa.Array, dtype: type) -> np.ndarray:
    """Deserialize the output of ``matrix_to_binary``. Requires at least one value."""
    return get_text_bytes(values).view(dtype).reshape(len(values), -1)


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Reduce each segment of ``values`` delimited by ``offsets``. Empty segments return 0."""
    result = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = np.diff(offsets) > 0
    result[is_nonempty] = ufunc.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return result


def get_segment_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the element indices of all segments, concatenated in order."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words for a batch of texts.

    The words of text i are ``distinct[code]`` for each code in ``codes[offsets[i]:offsets[i + 1]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = True) -> TokenizedTexts:
        """Tokenize on ASCII whitespace, lowercasing ASCII letters if ``lower`` is set. Words are stored as binary."""
        parts = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
        words = parts.flatten().cast(pa.binary())
        # Leading or trailing whitespace produces an empty token.
        is_word = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(is_word).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(is_word)[get_offsets(parts)],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def total(self, word_values: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        """Sum ``word_values``, which has one entry per distinct word, over the words in each text."""
        return reduce_segments(np.add, word_values[self.codes], self.offsets, dtype)
