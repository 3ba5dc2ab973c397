"""Token-id files: fixed-width bit packing in blocks, with random access by document."""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.staging import stage, text_blocks
from keelson.llm.word_ids import word_encoder
from keelson.session import ship_package, work_dir

BLOCK_IDS = 1 << 16


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Each id in ``bits`` bits, highest bit first, without gaps."""
    planes = np.unpackbits(ids.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)
    return np.packbits(planes[:, 32 - bits :]).tobytes()


def unpack_bits(packed: bytes, bits: int, n: int) -> np.ndarray:
    planes = np.zeros((n, 32), np.uint8)
    planes[:, 32 - bits :] = np.unpackbits(np.frombuffer(packed, np.uint8), count=n * bits).reshape(n, bits)
    return np.packbits(planes, axis=1).view(">u4").ravel().astype("<u4")


class TokenFileWriter:
    """Writes blocks of ``BLOCK_IDS`` packed ids, then where blocks and documents begin, then a JSON footer.

    The last 8 bytes give the footer's length. ``vocabulary`` fixes the width:
    the fewest bits that hold its largest id.
    """

    def __init__(self, out: pa.NativeFile, vocabulary: int):
        self.out, self.bits = out, max(1, (vocabulary - 1).bit_length())
        self.waiting: list[bytes] = []
        self.held = self.n_ids = 0
        self.block_starts, self.doc_starts, self.doc_ids = [0], [0], []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.waiting.append(ids)
        self.held += len(ids) // 4
        self.n_ids += len(ids) // 4
        self.doc_ids.append(doc_id)
        self.doc_starts.append(self.n_ids)
        if self.held >= BLOCK_IDS:
            self._flush(last=False)

    def _flush(self, last: bool) -> None:
        ids = np.frombuffer(b"".join(self.waiting), "<u4")
        whole = len(ids) if last else len(ids) // BLOCK_IDS * BLOCK_IDS
        for start in range(0, whole, BLOCK_IDS):
            packed = pack_bits(ids[start : min(start + BLOCK_IDS, whole)], self.bits)
            self.out.write(packed)
            self.block_starts.append(self.block_starts[-1] + len(packed))
        self.waiting, self.held = [ids[whole:].tobytes()], len(ids) - whole

    def close(self) -> None:
        self._flush(last=True)
        tables = [np.array(t, "<i8").tobytes() for t in (self.block_starts, self.doc_starts)]
        footer = json.dumps({"bits": self.bits, "block_ids": BLOCK_IDS, "doc_ids": self.doc_ids}).encode()
        self.out.write(b"".join([*tables, footer, np.array([len(self.doc_ids), len(footer)], "<i8").tobytes()]))


class TokenFile:
    """Reads ids of any document without unpacking the blocks before it."""

    def __init__(self, path: str):
        system, place = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(place)
        size = self.file.size()
        n_docs, footer = np.frombuffer(self.file.read_at(16, size - 16), "<i8").tolist()
        about = json.loads(self.file.read_at(footer, size - 16 - footer))
        self.bits, self.block_ids, self.doc_ids = about["bits"], about["block_ids"], about["doc_ids"]
        at = size - 16 - footer - 8 * (n_docs + 1)
        self.doc_starts = np.frombuffer(self.file.read_at(8 * (n_docs + 1), at), "<i8")
        blocks = -(-int(self.doc_starts[-1]) // self.block_ids) + 1
        self.block_starts = np.frombuffer(self.file.read_at(8 * blocks, at - 8 * blocks), "<i8")
        self.block, self.block_no = np.zeros(0, "<u4"), -1

    def _block(self, number: int) -> np.ndarray:
        if number != self.block_no:
            start, end = self.block_starts[number : number + 2].tolist()
            n = min(self.block_ids, int(self.doc_starts[-1]) - number * self.block_ids)
            self.block, self.block_no = unpack_bits(self.file.read_at(end - start, start), self.bits, n), number
        return self.block

    def spans(self, index: int) -> Iterator[np.ndarray]:
        """The ids of the document at ``index``, block by block."""
        start, end = self.doc_starts[index : index + 2].tolist()
        while start < end:
            number, inside = divmod(start, self.block_ids)
            part = self._block(number)[inside : inside + end - start]
            yield part
            start += len(part)


def write_token_files(docs: DataFrame, tokenizer_path: str, out_dir: str | None = None) -> DataFrame:
    """Encodes every text and writes token files in ascending doc_id order.

    The table is dealt by ranges of doc_id into as many files as the input has
    partitions. A task that is run again writes a file of its own, and only the
    files named in the returned table belong to the result: path, first_id
    (smallest doc_id), n_docs, n_ids, ids_before (ids in the files before it).
    Null texts count as empty and hold the end id alone; a null doc_id sorts
    first; an empty table gives no file.
    """
    spark = docs.sparkSession
    ship_package(spark)
    out_dir = out_dir or work_dir(spark, "token-files")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = max(1, rows.rdd.getNumPartitions())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer = word_encoder(tokenizer_path), None
        for batch in batches:
            for block in text_blocks(batch):
                if writer is None:
                    system, folder = fs.FileSystem.from_uri(out_dir)
                    system.create_dir(folder)
                    name = f"{uuid.uuid4().hex}.ids"
                    writer = TokenFileWriter(system.open_output_stream(f"{folder}/{name}"), encoder.size)
                for doc_id, ids in zip(block.column(0).to_pylist(), encoder.encode_block(block.column(1))):
                    writer.add(doc_id, ids)
        if writer is not None:
            writer.close()
            writer.out.close()
            row = [f"{out_dir}/{name}", writer.doc_ids[0], len(writer.doc_ids), writer.n_ids]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x], t) for x, t in zip(row, (pa.string(), pa.int64(), pa.int64(), pa.int64()))],
                ["path", "first_id", "n_docs", "n_ids"],
            )

    files = stage(
        rows.repartitionByRange(parts, "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(write, "path string, first_id long, n_docs long, n_ids long"),
        "token-file-list",
    )
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return files.withColumn("ids_before", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """What the files hold, one row per document: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it; the checksum is over
    the ids as little-endian unsigned 32-bit integers.
    """
    ship_package(files.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                tokens = TokenFile(path)
                sums = []
                for index in range(len(tokens.doc_ids)):
                    crc = 0
                    for part in tokens.spans(index):
                        crc = zlib.crc32(part.tobytes(), crc)
                    sums.append(crc)
                columns = [tokens.doc_ids, tokens.doc_starts[:-1] + before, np.diff(tokens.doc_starts), sums]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"]
                )

    listed = files.select("path", "ids_before")
    return listed.repartition(max(1, files.count())).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
