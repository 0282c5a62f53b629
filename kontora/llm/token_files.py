"""Token files: documents as ids in a compact binary format.

Ids are renumbered by how often the corpus uses them, so frequent ones become small
numbers. A number takes one to four data bytes; its byte count sits apart, as two bits
of a control byte that serves four numbers. Decoding looks a control byte up in a
table of byte masks and needs no loop over numbers.

A dataset is a folder with two Parquet tables. ``ranks`` lists the ids, most frequent
first. ``blocks`` holds runs of whole documents in order of their ids: document ids,
lengths, control bytes and data bytes. Spark writes and reads both, so any store that
Spark reaches will do, and a lost task is simply written again.
"""

from __future__ import annotations

import functools
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontora.llm.tables import read_table, source_columns
from kontora.runtime import stage, work_path

END_ID = 2
#: A block ends with the document that brings it to this many ids.
BLOCK_IDS = 1 << 18
#: Words whose ids a Python worker remembers, also from one task to the next.
KNOWN_WORDS = 1_000_000

BLOCKS = "part int, block int, n_documents int, doc_ids binary, has_id binary, lengths binary, control binary, data binary"

_SIZES = np.stack([(np.arange(256) >> shift & 3) + 1 for shift in (0, 2, 4, 6)], axis=1)
#: For each control byte, which of the sixteen bytes of its four numbers are stored.
_STORED = (np.arange(4) < _SIZES[:, :, None]).reshape(256, 16)


def pack_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit numbers."""
    padded = np.zeros(-(-len(numbers) // 4) * 4, dtype="<u4")
    padded[:len(numbers)] = numbers
    extra = (padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    control = (extra.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1).astype(np.uint8)
    return control.tobytes(), padded.view(np.uint8).reshape(-1, 16)[_STORED[control]].tobytes()


def unpack_numbers(control: bytes, data: bytes, count: int) -> np.ndarray:
    stored = _STORED[np.frombuffer(control, dtype=np.uint8)]
    numbers = np.zeros(stored.shape, dtype=np.uint8)
    numbers[stored] = np.frombuffer(data, dtype=np.uint8)
    return numbers.reshape(-1).view("<u4")[:count]


@functools.lru_cache(maxsize=1)
def _tokenizer(path: str):
    """The tokenizer of a file, and the ids of words that it has encoded."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path), {}


def _encoder(tokenizer_json: str, end_id: int, width: str):
    """Ids of whole texts, word by word: the vocabulary's rules never look across white space."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer, known = _tokenizer(tokenizer_json)
        end = np.array([end_id], dtype=width).tobytes()
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                texts = [text.split() for text in part.column("text").to_pylist()]  # bytes: ASCII white space only
                if len(known) > KNOWN_WORDS:
                    known.clear()
                new = list(set().union(*texts) - known.keys())
                encoded = tokenizer.encode_batch([word.decode() for word in new], add_special_tokens=False)
                known.update((word, np.array(one.ids, dtype=width).tobytes()) for word, one in zip(new, encoded))
                yield pa.record_batch({"doc_id": part.column("doc_id"), "ids": pa.array(
                    [b"".join([*map(known.__getitem__, words), end]) for words in texts], pa.binary())})
    return run


def encode_texts(documents: DataFrame, tokenizer_json: str, end_id: int = END_ID, width: str = "<u4") -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian, ``<u4`` or ``<u2`` as ``width`` says) of each text and its end id.

    ``tokenizer_json`` is a file of the tokenizers library that every executor can
    open, with rules that treat white-space-separated words one by one.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(_encoder(tokenizer_json, end_id, width), "doc_id long, ids binary")


def _id_counter(width: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                rows = batch.column("ids").slice(start, 512).to_pylist()
                found = np.bincount(np.frombuffer(b"".join(rows), dtype=width))
                if len(found) > len(counts):
                    counts = np.concatenate([counts, np.zeros(len(found) - len(counts), dtype=np.int64)])
                counts[:len(found)] += found
        used = np.flatnonzero(counts)
        yield pa.record_batch({"id": pa.array(used, pa.int64()), "uses": pa.array(counts[used], pa.int64())})
    return run


def _block_writer(ids_by_rank: np.ndarray, width: str):
    size = np.dtype(width).itemsize
    ranks = np.zeros(int(ids_by_rank.max(initial=0)) + 1, dtype=np.uint32)
    ranks[ids_by_rank] = np.arange(len(ids_by_rank))

    def block(part: int, number: int, rows: list[tuple]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(ids for _, ids in rows), dtype=width)
        control, data = pack_numbers(ranks[ids])
        keys = [key for key, _ in rows]
        values = {
            "part": part, "block": number, "n_documents": len(rows),
            "doc_ids": np.array([key or 0 for key in keys], dtype="<i8").tobytes(),
            "has_id": np.array([key is not None for key in keys]).tobytes(),
            "lengths": np.array([len(ids) // size for _, ids in rows], dtype="<i8").tobytes(), "control": control, "data": data}
        types = [pa.int32()] * 3 + [pa.binary()] * 5
        return pa.record_batch({name: pa.array([value], kind) for (name, value), kind in zip(values.items(), types)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, rows, held = 0, 0, [], 0
        for batch in batches:
            for part, key, ids in zip(*(batch.column(name).to_pylist() for name in ("part", "doc_id", "ids"))):
                rows.append((key, ids))
                held += len(ids) // size
                if held >= BLOCK_IDS:
                    yield block(part, number, rows)
                    number, rows, held = number + 1, [], 0
        if rows:
            yield block(part, number, rows)
    return run


def write_token_files(encoded: DataFrame, path: str, width: str = "<u4") -> None:
    """Write ``doc_id`` and ``ids`` (of ``width``) as a dataset at ``path``, in order of ids, a NULL id first."""
    spark = encoded.sparkSession
    encoded = stage(encoded)
    uses = (encoded.select("ids").mapInArrow(_id_counter(width), "id long, uses long")
            .groupBy("id").agg(F.sum("uses").alias("uses"))).toArrow()  # one row per id of the vocabulary
    ids, uses = np.array(uses["id"], dtype=np.int64), np.array(uses["uses"], dtype=np.int64)
    ids = ids[np.lexsort((ids, -uses))]
    spark.createDataFrame([(ids.astype("<u4").tobytes(),)], "ids binary").coalesce(1).write.parquet(f"{path}/ranks")
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (encoded.repartitionByRange(count, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("ids"))
     .select(F.spark_partition_id().alias("part"), "doc_id", "ids")
     .mapInArrow(_block_writer(ids, width), BLOCKS).write.parquet(f"{path}/blocks"))


def _block_reader(ids_by_rank: np.ndarray, digest_only: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.frombuffer(row["lengths"], dtype="<i8")
                ends = np.cumsum(lengths)
                ids = ids_by_rank[unpack_numbers(row["control"], row["data"], int(ends[-1]))]
                documents = [ids[end - length:end].tobytes() for end, length in zip(ends, lengths)]
                count = len(lengths)
                known = np.frombuffer(row["has_id"], dtype=bool)
                result = {
                    "part": pa.array(np.full(count, row["part"]), pa.int32()),
                    "block": pa.array(np.full(count, row["block"]), pa.int32()),
                    "doc_id": pa.array(np.frombuffer(row["doc_ids"], dtype="<i8"), mask=~known),
                    "before": pa.array(ends - lengths), "n_tokens": pa.array(lengths)}
                result["ids_crc32" if digest_only else "ids"] = (
                    pa.array([zlib.crc32(one) for one in documents], pa.int64()) if digest_only
                    else pa.array(documents, pa.binary()))
                yield pa.record_batch(result)
    return run


def read_token_files(spark: SparkSession, path: str, digest_only: bool = False) -> DataFrame:
    """The documents of a dataset: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before. With ``digest_only`` the ids are
    decoded but only their CRC-32 is returned, as ``ids_crc32``.
    """
    ids = np.frombuffer(spark.read.parquet(f"{path}/ranks").first()["ids"], dtype="<u4")
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    last = "ids_crc32 long" if digest_only else "ids binary"
    rows = blocks.mapInArrow(_block_reader(ids, digest_only),
                             f"part int, block int, doc_id long, before long, n_tokens long, {last}")
    sizes = blocks.select("part", "block", "lengths").mapInArrow(_block_sizes, "part int, block int, size long")
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size"))
    running = lambda window: F.coalesce(F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("part", running(Window.orderBy("part")).alias("_part_start"))
    starts = (sizes.withColumn("_block_start", running(Window.partitionBy("part").orderBy("block"))).join(parts, "part")
              .select("part", "block", (F.col("_part_start") + F.col("_block_start")).alias("_start")))
    return rows.join(starts, ["part", "block"]).select(
        "doc_id", (F.col("_start") + F.col("before")).alias("start"), "n_tokens", last.split()[0])


def _block_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [int(np.frombuffer(one, dtype="<i8").sum()) for one in batch.column("lengths").to_pylist()]
        yield pa.record_batch({"part": batch.column("part"), "block": batch.column("block"), "size": pa.array(sizes, pa.int64())})


def document_tokens(spark: SparkSession, folder: str, tokenizer_json: str | None = None) -> DataFrame:
    """Write the whole ``documents`` table as token files and read it back.

    The vocabulary defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    tokenizer_json = tokenizer_json or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = work_path(spark, "token-files", uuid.uuid4().hex)
    documents = source_columns(read_table(spark, folder, "documents"), {"doc_id": "doc_id", "text": "text"})
    width = "<u2" if _tokenizer(tokenizer_json)[0].get_vocab_size() <= 1 << 16 else "<u4"  # halves what is shuffled
    write_token_files(encode_texts(documents, tokenizer_json, width=width), path, width)
    return read_token_files(spark, path, digest_only=True)
