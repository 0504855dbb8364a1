"""Documents as flat files of token ids that a trainer can memory-map.

A folder of token files holds, for each range of document ids, three files:
``<name>.ids`` (unsigned 16- or 32-bit token ids, one after another), ``<name>.offsets``
(unsigned 64-bit: where each document begins in that file, and its end) and ``<name>.docs``
(signed 64-bit document ids). The Parquet table ``index`` lists the files in document
order with ``base``, the number of tokens before each: the prefix sum of the files' sizes.
All numbers are little-endian.
"""

import os
import uuid
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeeds.llm.tokens import encoder

INDEX = "file string, first_doc bigint, n_docs bigint, n_tokens bigint, width int, base bigint"
ROWS = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, width: int = 2) -> None:
    """Writes ``docs`` (doc_id, text) to ``folder``, a new folder on storage that all
    machines share, in ascending order of doc_id.

    Every document ends with ``end_id``; a null or empty text is that id alone. Repeated
    rows are written as often as they occur. Rows without doc_id have no place in the
    order and are left out. ``width`` is the bytes of an id: 2 holds vocabularies of up to
    65,536 ids. A task that runs twice writes files of other names, and the index lists
    those of the attempt that counted.
    """
    end = np.array([end_id], "<u4").tobytes()
    kind = f"<u{width}"

    def write(batches):
        store, root = fs.FileSystem.from_uri(folder)
        name = uuid.uuid4().hex
        store.create_dir(root, recursive=True)
        ids, lengths, first = [], [], None
        with store.open_output_stream(f"{root}/{name}.ids") as out:
            for batch in batches:
                encode = encoder(tokenizer).encode
                for text in batch.column("text"):
                    coded = np.frombuffer(encode(text.as_py()) + end, "<u4")
                    if width < 4 and coded.max() >> (8 * width):
                        raise ValueError(f"token id {coded.max()} needs more than {width} bytes")
                    out.write(coded.astype(kind).tobytes())
                    lengths.append(len(coded))
                ids.append(batch.column("doc_id").to_numpy(zero_copy_only=False))
        if not lengths:
            store.delete_file(f"{root}/{name}.ids")
            return
        ids = np.concatenate(ids).astype("<i8")
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype("<u8")
        for part, values in (("docs", ids), ("offsets", offsets)):
            with store.open_output_stream(f"{root}/{name}.{part}") as out:
                out.write(values.tobytes())
        first = int(ids[0])
        yield pa.RecordBatch.from_pydict({
            "file": [name], "first_doc": [first], "n_docs": [len(ids)], "n_tokens": [int(offsets[-1])],
            "width": pa.array([width], pa.int32()), "base": pa.array([0], pa.int64()),
        })

    spark = docs.sparkSession
    files = (
        docs.select("doc_id", "text")
        .filter(F.col("doc_id").isNotNull())
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write, INDEX)
        .collect()  # one row for each file
    )
    files.sort(key=lambda f: f.first_doc)
    bases = accumulate((f.n_tokens for f in files), initial=0)
    rows = [(*f[:-1], base) for f, base in zip(files, bases)]
    spark.createDataFrame(rows, INDEX).coalesce(1).write.parquet(os.path.join(folder, "index"))


def _mapped(folder: str, file: str, kind: str) -> np.ndarray:
    """The numbers in a file: memory-mapped where the store is a file system of the machine."""
    store, root = fs.FileSystem.from_uri(folder)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(f"{root}/{file}", kind, "r")
    with store.open_input_file(f"{root}/{file}") as source:
        return np.frombuffer(source.read(), kind)


def read_documents(folder: str, name: str, width: int):
    """(doc_id, offset in the file, token ids) of each document in one file."""
    ids, offsets = _mapped(folder, f"{name}.ids", f"<u{width}"), _mapped(folder, f"{name}.offsets", "<u8")
    for doc, begin, end in zip(_mapped(folder, f"{name}.docs", "<i8").tolist(), offsets[:-1].tolist(), offsets[1:].tolist()):
        yield doc, begin, ids[begin:end]


def describe_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each document, read from the token files: where it starts among all
    documents' tokens, its number of tokens, and the CRC-32 of its ids as unsigned 32-bit
    integers."""
    index = spark.read.schema(INDEX).parquet(os.path.join(folder, "index"))

    def describe(batches):
        for batch in batches:
            for file in batch.to_pylist():
                rows = [
                    (doc, file["base"] + begin, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                    for doc, begin, ids in read_documents(folder, file["file"], file["width"])
                ]
                columns = ("doc_id", "start", "n_tokens", "ids_crc32")
                yield pa.RecordBatch.from_pydict({c: pa.array(v, pa.int64()) for c, v in zip(columns, zip(*rows))})

    files = max(1, index.count())
    return index.repartition(min(files, 10_000), "file").mapInArrow(describe, ROWS)
