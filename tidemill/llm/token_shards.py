"""Write and read a corpus as binary shards of token ids, stored in training order.

Documents are concatenated in id order and split into fixed-length sequences. A keyed permutation
assigns each sequence a slot, and each shard holds a range of slots at a fixed stride. A trainer can
therefore read the files sequentially and resume at any slot with a single seek.

    layout.json          the serialized ShardLayout
    shard-00000000.bin   raw token ids
    documents/           index table with each document's token offset and count
    complete             completion marker, written last
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.batches import Batches, expand_counts
from tidemill.llm.byte_pairs import DEFAULT_RANKS_FILE, BytePairVocabulary
from tidemill.llm.feistel import FeistelPermutation
from tidemill.llm.tokenizer_files import read_tokenizer_file
from tidemill.operators.columns import column
from tidemill.operators.ordered import with_running_aggregate
from tidemill.plans.workspace import (
    SHUFFLE_CLEANUP_SETTINGS,
    materialize_to_files,
    new_work_folder,
)
from tidemill.session import session_settings
from tidemill.sources.file_tasks import Location
from tidemill.sources.folders import MarkerFolder
from tidemill.sources.named_files import resolve_location
from tidemill.sources.tables import StoredTable

_LAYOUT, _COMPLETE = "layout.json", "complete"

_DOCUMENTS_PER_FILE = 500_000
_DOCUMENTS_PER_BATCH = 1_024
_READ_BYTES = 2**22


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to locate a sequence in the shards."""

    n_tokens: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_of_text: int
    key: str
    corpus_digest: str

    @property
    def n_sequences(self) -> int:
        """The number of sequences, which equals the number of slots."""
        return math.ceil(self.n_tokens / self.sequence_length)

    @property
    def n_shards(self) -> int:
        """The number of shard files. Only the last may be partially filled."""
        return math.ceil(self.n_sequences / self.shard_sequences)

    @property
    def stride(self) -> int:
        """The size of one slot in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def order(self) -> FeistelPermutation:
        """The permutation that maps a sequence's index in the corpus to its slot."""
        return FeistelPermutation(self.n_sequences, self.key)

    def slots(self, shard: int) -> range:
        """Return the range of slots stored in a shard."""
        start = shard * self.shard_sequences
        return range(start, min(start + self.shard_sequences, self.n_sequences))


def write_token_shards(
    docs: DataFrame,
    folder: str,
    *,
    key: str = "",
    ranks_file: str = DEFAULT_RANKS_FILE,
    id_column: str = "doc_id",
    text_column: str = "text",
    sequence_length: int = 2_048,
    shard_sequences: int = 8_192,
    waves: int = 2,
) -> ShardLayout:
    """Tokenize all documents and write them to ``folder`` in the training order set by ``key``.

    Every document ends with the end-of-text token, which also pads the corpus's last sequence. Null
    or empty text produces only that token, duplicate rows are kept, null ids sort last, and empty
    input produces no shards. The output bytes do not depend on the input's partitioning.

    Tokens are shuffled once, over ``waves`` passes that each cover a range of shards, so executors
    only need disk space for one wave. An interrupted run can be resumed and skips completed waves.
    Raises ``ValueError`` if the folder was initialized with different documents or settings.
    """
    if min(sequence_length, shard_sequences, waves) < 1:
        raise ValueError(
            "the sequence length, the shard size and the waves must be positive"
        )
    spark = docs.sparkSession
    vocabulary = BytePairVocabulary(read_tokenizer_file(ranks_file))
    store = new_work_folder(spark, "tokens")
    offsets_df = _tokenize(docs, store, vocabulary, id_column, text_column)
    aggregates = (
        F.sum("n_tokens"),
        F.sum(F.col("digest").cast("decimal(28)")),
        F.count_distinct("file"),
    )
    n_tokens, digest, n_files = offsets_df.agg(*aggregates).first()
    layout = ShardLayout(
        n_tokens=n_tokens or 0,
        sequence_length=sequence_length,
        shard_sequences=shard_sequences,
        dtype=vocabulary.dtype,
        end_of_text=vocabulary.end_of_text,
        key=key,
        corpus_digest=f"{int(digest or 0) % 2**64:016x}",
    )

    markers = MarkerFolder(spark, folder)
    existing_files = set(markers.names())
    if _LAYOUT not in existing_files:
        markers.add(_LAYOUT, json.dumps(asdict(layout), indent=2))
    elif json.loads(markers.read(_LAYOUT)) != asdict(layout):
        raise ValueError(f"{folder} was begun with other documents or settings")
    shards_per_wave = max(math.ceil(layout.n_shards / waves), 1)
    for first_shard in range(0, layout.n_shards, shards_per_wave):
        wave = range(layout.n_shards)[first_shard : first_shard + shards_per_wave]
        if not existing_files.issuperset(map(shard_name, wave)):
            by_file_df = offsets_df.select("file", "row", "first_token").repartition(
                n_files, "file"
            )
            _write_wave(
                by_file_df,
                resolve_location(spark, store),
                resolve_location(spark, folder),
                layout,
                wave,
            )
    if _COMPLETE not in existing_files:
        index_df = offsets_df.select(
            F.col("id").alias(id_column), "first_token", "n_tokens"
        )
        StoredTable(spark, f"{folder}/documents").replace(index_df)
        markers.add(_COMPLETE)
    return layout


def read_layout(spark: SparkSession, folder: str) -> ShardLayout:
    """Read the layout of a shard folder, which must contain the completion marker."""
    markers = MarkerFolder(spark, folder)
    if _COMPLETE not in markers.names():
        raise FileNotFoundError(f"{folder} holds no complete set of shards")
    return ShardLayout(**json.loads(markers.read(_LAYOUT)))


def read_token_shards(
    spark: SparkSession, folder: str, first_slot: int = 0
) -> DataFrame:
    """Read each ``slot``, its corpus ``sequence_no`` and ``tokens``, starting at ``first_slot``."""
    layout = read_layout(spark, folder)
    location = resolve_location(spark, folder)

    def read_partition(batches: Batches) -> Batches:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for slots, tokens in _read_shard(location, layout, shard, first_slot):
                yield pa.record_batch(
                    {
                        "slot": slots,
                        "sequence_no": layout.order.backward(slots),
                        "tokens": [sequence.tobytes() for sequence in tokens],
                    }
                )

    shard_ids = range(first_slot // layout.shard_sequences, layout.n_shards)
    shards_df = spark.range(
        shard_ids.start, shard_ids.stop, numPartitions=max(len(shard_ids), 1)
    )
    return shards_df.mapInArrow(
        read_partition, "slot bigint, sequence_no bigint, tokens binary"
    )


def iter_training_sequences(
    location: Location, first_slot: int = 0
) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at ``first_slot``, without a SparkSession."""
    filesystem, folder = location.open()
    with filesystem.open_input_stream(f"{folder}/{_LAYOUT}") as stream:
        layout = ShardLayout(**json.loads(stream.read()))
    for shard in range(first_slot // layout.shard_sequences, layout.n_shards):
        for _, tokens in _read_shard(location, layout, shard, first_slot):
            yield from tokens


def shard_name(shard: int) -> str:
    """Return the file name for a shard."""
    return f"shard-{shard:08d}.bin"


def _tokenize(
    docs: DataFrame,
    store: str,
    vocabulary: BytePairVocabulary,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Stage tokens as Parquet and return each document's ``file``, ``row`` and corpus offset."""
    tokens_df = docs.select(
        column(id_column).alias("id"),
        vocabulary.encode(column(text_column)).alias("tokens"),
    )
    n_tokens = F.floor(F.length("tokens") / np.dtype(vocabulary.dtype).itemsize)
    tokens_df = tokens_df.withColumns(
        {"n_tokens": n_tokens, "digest": F.xxhash64("id", "tokens")}
    )
    tokens_df.write.options(
        compression="zstd", maxRecordsPerFile=_DOCUMENTS_PER_FILE
    ).parquet(store)

    staged_df = docs.sparkSession.read.schema(tokens_df.schema).parquet(store)
    metadata_columns = F.col("_metadata.file_name").alias("file"), F.col(
        "_metadata.row_index"
    ).alias("row")
    counts_df = staged_df.select("id", "digest", "n_tokens", *metadata_columns)
    sort_keys = [F.col("id").asc_nulls_last(), "digest", "file", "row"]
    cumulative_df = with_running_aggregate(
        counts_df, "end", "sum", F.col("n_tokens"), sort_keys
    )
    first_token = F.col("end") - F.col("n_tokens")
    return materialize_to_files(
        cumulative_df.withColumn("first_token", first_token).drop("end"), "token-places"
    )


def _write_wave(
    places: DataFrame,
    store: Location,
    target: Location,
    layout: ShardLayout,
    wave: range,
) -> None:
    """Write one wave of shards, reading staged tokens directly to avoid a join with the offsets."""

    def read_chunks(batches: Batches) -> Batches:
        offsets = pa.Table.from_batches(batches).sort_by("row")
        token_offsets = offsets["first_token"].to_numpy()
        filesystem, folder = store.open()
        with pq.ParquetFile(
            f"{folder}/{offsets['file'][0]}", filesystem=filesystem
        ) as file:
            for batch in file.iter_batches(_DOCUMENTS_PER_BATCH, columns=["tokens"]):
                yield _split_at_sequence_boundaries(
                    batch["tokens"], token_offsets[: len(batch)], layout, wave
                )
                token_offsets = token_offsets[len(batch) :]

    chunks_df = places.groupBy("file").applyInArrow(
        read_chunks, "slot bigint, at bigint, tokens binary"
    )
    partition_id = (
        F.call_function("div", F.col("slot"), F.lit(layout.shard_sequences))
        - wave.start
    )
    by_shard_df = chunks_df.repartitionById(len(wave), partition_id.cast("int"))
    written_df = by_shard_df.mapInArrow(
        partial(_write_shard, target, layout), "shard bigint"
    )
    with session_settings(places.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        written_df.count()


def _split_at_sequence_boundaries(
    tokens: pa.Array, token_offsets: np.ndarray, layout: ShardLayout, wave: range
) -> pa.RecordBatch:
    """Split documents into the wave's token chunks, each with a ``slot`` and byte offset ``at``."""
    starts = token_offsets * np.dtype(layout.dtype).itemsize
    ends = starts + pc.binary_length(tokens).to_numpy()
    stride = layout.stride
    doc_index, chunk_index = expand_counts((ends - 1) // stride - starts // stride + 1)
    sequences = starts[doc_index] // stride + chunk_index
    slots = layout.order.forward(sequences)
    in_wave = (slots >= layout.slots(wave[0]).start) & (
        slots < layout.slots(wave[-1]).stop
    )
    # Byte offset of each sequence relative to the document; negative if it starts earlier.
    relative_offsets = (sequences * stride - starts[doc_index])[in_wave]
    doc_bytes = tokens.to_pylist()
    chunks = [
        doc_bytes[row][max(offset, 0) : offset + stride]
        for row, offset in zip(
            doc_index[in_wave].tolist(), relative_offsets.tolist(), strict=True
        )
    ]
    columns = [
        slots[in_wave],
        np.maximum(-relative_offsets, 0),
        pa.array(chunks, pa.binary()),
    ]
    return pa.record_batch(columns, ["slot", "at", "tokens"])


def _write_shard(target: Location, layout: ShardLayout, batches: Batches) -> Batches:
    """Assemble and write one shard from token chunks, which may arrive in any order."""
    shard, stride = None, layout.stride
    tokens_per_shard = layout.shard_sequences * layout.sequence_length
    buffer = memoryview(
        np.full(tokens_per_shard, layout.end_of_text, layout.dtype).view(np.uint8)
    )
    for batch in batches:
        for slot, offset, chunk in zip(
            *(values.to_pylist() for values in batch.columns), strict=True
        ):
            shard, row = divmod(slot, layout.shard_sequences)
            start = row * stride + offset
            buffer[start : start + len(chunk)] = chunk
    if shard is not None:
        target.add(shard_name(shard), buffer[: len(layout.slots(shard)) * stride])
        yield pa.record_batch({"shard": [shard]})


def _read_shard(
    location: Location, layout: ShardLayout, shard: int, first_slot: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of consecutive slots, each with a token matrix of one sequence per row."""
    filesystem, folder = location.open()
    shard_slots = layout.slots(shard)
    start_slot = max(first_slot, shard_slots.start)
    slots_per_read = max(_READ_BYTES // layout.stride, 1)
    with filesystem.open_input_file(f"{folder}/{shard_name(shard)}") as stream:
        stream.seek((start_slot - shard_slots.start) * layout.stride)
        for batch_start in range(start_slot, shard_slots.stop, slots_per_read):
            slots = np.arange(
                batch_start, min(batch_start + slots_per_read, shard_slots.stop)
            )
            tokens = np.frombuffer(
                stream.read(len(slots) * layout.stride), layout.dtype
            )
            yield slots, tokens.reshape(len(slots), layout.sequence_length)
