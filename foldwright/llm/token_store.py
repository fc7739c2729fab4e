"""Token ids stored in raw binary shards, with constant-time lookup by document id.

Directory layout:

- ``shards/<n>.ids``: raw little-endian token ids, 16-bit if the vocabulary fits, otherwise 32-bit.
  Documents are sorted by ascending id within and across shards.
- ``index/<n>.idx``: one hash partition of the index. Contains an 8-byte length prefix, a minimal
  perfect hash, and one fixed-size entry per slot: fingerprint, shard, offset and length.
- ``documents/``: a Parquet table of document locations, used for scans.
- ``manifest.json``: written last, so a store without it is incomplete.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, substring, xxhash64

from foldwright.hashing import mix
from foldwright.llm.arrays import Ragged, lengths_to_offsets, portions, run_offsets
from foldwright.llm.perfect_hash import PerfectHash
from foldwright.llm.tables import column, text_or_empty, write_table
from foldwright.llm.task_files import open_atomic_output, open_input
from foldwright.llm.tasks import TARGET_BATCH_BYTES, rebatch_by_size
from foldwright.llm.tokenizing import (
    ID_TYPE,
    Encoder,
    get_max_token_id,
    broadcast_encoder,
)
from foldwright.sources.files import HadoopFileSystem, escape_glob

KEYS_PER_INDEX_PART = 100_000

_INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<i4"), ("offset", "<i8"), ("n_tokens", "<u4")]
)
_LOCATIONS_SCHEMA = "doc_id long, shard int, offset long, n_tokens long"
_SPARK_HASH_SEED = 42


@dataclass(frozen=True)
class TokenStore:
    folder: str
    id_type: str
    index_parts: int
    shard_starts: list[int]

    @classmethod
    def open(cls, uri: str) -> "TokenStore":
        """Open a completed store by URI or absolute path. Neither this nor ``get`` requires a Spark session."""
        with open_input(f"{uri}/manifest.json") as file:
            return cls(uri, **json.loads(file.read()))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if not found, using a constant number of small reads."""
        if not self.index_parts:
            return None
        digest = xxhash.xxh64_digest(
            doc_id.to_bytes(8, "little", signed=True), _SPARK_HASH_SEED
        )
        matches = self._probe(
            int.from_bytes(digest, signed=True) % self.index_parts, np.array([doc_id])
        )
        return next(
            (
                self._read(row["shard"], row["offset"], row["n_tokens"])
                for row in matches.to_pylist()
            ),
            None,
        )

    def keys(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.schema(_LOCATIONS_SCHEMA)
            .parquet(escape_glob(f"{self.folder}/documents"))
            .select("doc_id")
        )

    def fetch(self, keys: DataFrame, id_column: str = "doc_id") -> DataFrame:
        """Return ``doc_id, start, n_tokens, ids`` for each distinct key found in the store.

        ``start`` is the document's global token offset. ``ids`` holds little-endian 32-bit integers.
        """
        lookup_keys = (
            keys.select(column(id_column).cast("long").alias("doc_id"))
            .dropna()
            .distinct()
        )
        bucketed = _add_index_partition(
            lookup_keys.where(lit(self.index_parts > 0)), self.index_parts
        )
        locations = (
            bucketed.repartition("part")
            .sortWithinPartitions("part")
            .mapInArrow(self._locate, _LOCATIONS_SCHEMA)
        )
        sorted_locations = locations.repartition("shard").sortWithinPartitions(
            "shard", "offset"
        )
        return sorted_locations.mapInArrow(
            self._load, "doc_id long, start long, n_tokens long, ids binary"
        )

    def _locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partition_ids = batch["part"].to_numpy()
            keys = batch["doc_id"].to_numpy()
            for start, end in pairwise(run_offsets(partition_ids)):
                yield self._probe(partition_ids[start], keys[start:end])

    def _probe(self, partition_id: int, keys: np.ndarray) -> pa.RecordBatch:
        with open_input(_index_path(self.folder, partition_id)) as file:
            hash_size = int.from_bytes(file.read(8), "little")
            slots = PerfectHash.from_bytes(file.read(hash_size)).slots(keys)
            keys, slots = keys[slots >= 0], slots[slots >= 0]
            low, high = (slots.min(), slots.max() + 1) if len(slots) else (0, 0)
            buffer = file.read_at(
                (high - low) * _INDEX_ENTRY_DTYPE.itemsize,
                8 + hash_size + low * _INDEX_ENTRY_DTYPE.itemsize,
            )
        entries = np.frombuffer(buffer, _INDEX_ENTRY_DTYPE)[slots - low]
        is_match = entries["fingerprint"] == mix(keys)
        return pa.record_batch(
            {
                "doc_id": keys[is_match],
                "shard": entries["shard"][is_match],
                "offset": entries["offset"][is_match],
                "n_tokens": entries["n_tokens"][is_match].astype(np.int64),
            }
        )

    def _load(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Read the token ids at each location, coalescing adjacent documents into a single read."""
        shard_starts = np.array(self.shard_starts)
        for batch in batches:
            for start, end in portions(
                batch["n_tokens"].to_numpy(), TARGET_BATCH_BYTES
            ):
                keys, shards, offsets, lengths = (
                    values.to_numpy() for values in batch[start:end].columns
                )
                bounds = lengths_to_offsets(lengths)
                runs = pairwise(run_offsets(shards, offsets - bounds[:-1]))
                ids = np.concatenate(
                    [
                        self._read(shards[a], offsets[a], bounds[b] - bounds[a])
                        for a, b in runs
                    ]
                )
                columns = [
                    keys,
                    shard_starts[shards] + offsets,
                    lengths,
                    Ragged(ids, bounds).to_binary(),
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    def _read(self, shard: int, offset: int, count: int) -> np.ndarray:
        itemsize = np.dtype(self.id_type).itemsize
        with open_input(_shard_path(self.folder, shard)) as file:
            return np.frombuffer(
                file.read_at(count * itemsize, offset * itemsize), self.id_type, count
            ).astype(ID_TYPE)


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    keys_per_part: int = KEYS_PER_INDEX_PART,
) -> TokenStore:
    """Tokenize each text, append ``end_id``, and write a store to a new folder accessible to PyArrow.

    Null and empty texts are stored as just ``end_id``. All rows are written: null ids sort last and
    cannot be fetched, and a duplicate id resolves to the text that sorts first. Empty input
    produces an empty store. File writes are atomic and every task attempt writes the same bytes,
    so task retries and speculative execution are safe.
    """
    spark = docs.sparkSession
    fs = HadoopFileSystem(docs.sparkSession)
    if fs.names(folder):
        raise FileExistsError(f"A token store needs a new or empty folder: {folder}")
    folder = fs.qualified(folder)
    id_type = "<u2" if max(get_max_token_id(tokenizer_path), end_id) < 2**16 else "<u4"

    texts = docs.select(
        column(id_column).cast("long").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )
    # Include a text prefix in the range key so that the rows of a hot id can be split across shards.
    range_keys = [col("doc_id").asc_nulls_last(), substring("text", 1, 32)]
    sorted_texts = texts.repartitionByRange(*range_keys).sortWithinPartitions(
        range_keys[0], "text"
    )
    write_shard = partial(
        _write_shard, folder, broadcast_encoder(spark, tokenizer_path), end_id, id_type
    )
    locations = write_table(
        sorted_texts.mapInArrow(write_shard, _LOCATIONS_SCHEMA), f"{folder}/documents"
    )

    shard_stats = (
        locations.groupBy("shard").agg(F.sum("n_tokens"), F.count("doc_id")).collect()
    )
    sizes = {shard: size for shard, size, _ in shard_stats}
    shard_starts = list(
        accumulate(
            (sizes.get(shard, 0) for shard in range(max(sizes, default=0))), initial=0
        )
    )
    num_partitions = -(
        -sum(num_keys for _, _, num_keys in shard_stats) // keys_per_part
    )
    _write_index(locations, folder, num_partitions)

    manifest = {
        "id_type": id_type,
        "index_parts": num_partitions,
        "shard_starts": shard_starts,
    }
    fs.write_text(f"{folder}/manifest.json", json.dumps(manifest))
    return TokenStore(folder, **manifest)


def _write_shard(
    folder: str,
    encoder: Callable[[], Encoder],
    end_id: int,
    id_type: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    shard, offset = TaskContext.get().partitionId(), 0
    with open_atomic_output(_shard_path(folder, shard)) as file:
        for batch in rebatch_by_size(chain([first_batch], batches)):
            ids = encoder()(batch["text"]).ended_with(end_id)
            file.write(ids.values.astype(id_type).tobytes())
            columns = [
                batch["doc_id"],
                np.full(len(batch), shard, np.int32),
                offset + ids.offsets[:-1],
                ids.lengths,
            ]
            yield pa.record_batch(columns, ["doc_id", "shard", "offset", "n_tokens"])
            offset += len(ids.values)


def _write_index(locations: DataFrame, folder: str, num_partitions: int) -> None:
    def write_partition(partition_ids: pa.Table, rows: pa.Table) -> pa.Table:
        keys = rows["doc_id"].to_numpy()
        perfect_hash = PerfectHash.build(keys)
        entries = np.zeros(len(keys), _INDEX_ENTRY_DTYPE)
        slots = perfect_hash.slots(keys)
        entries["fingerprint"][slots] = mix(keys)
        for name in _INDEX_ENTRY_DTYPE.names[1:]:
            entries[name][slots] = rows[name].to_numpy()
        serialized_hash = perfect_hash.to_bytes()
        with open_atomic_output(
            _index_path(folder, partition_ids["part"][0].as_py())
        ) as file:
            file.write(
                len(serialized_hash).to_bytes(8, "little")
                + serialized_hash
                + entries.tobytes()
            )
        return partition_ids

    deduped = (
        locations.dropna()
        .groupBy("doc_id")
        .agg(F.min(struct("shard", "offset", "n_tokens")).alias("at"))
    )
    entries = _add_index_partition(
        deduped.select("doc_id", "at.*"), num_partitions
    ).groupBy("part")
    partitions = (
        locations.sparkSession.range(num_partitions).toDF("part").groupBy("part")
    )
    partitions.cogroup(entries).applyInArrow(write_partition, "part long").write.format(
        "noop"
    ).mode("append").save()


def _add_index_partition(keys: DataFrame, num_partitions: int) -> DataFrame:
    return keys.withColumn(
        "part", pmod(xxhash64("doc_id"), lit(max(num_partitions, 1)))
    )


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shards/{shard:07d}.ids"


def _index_path(folder: str, partition_id: int) -> str:
    return f"{folder}/index/{partition_id:07d}.idx"
