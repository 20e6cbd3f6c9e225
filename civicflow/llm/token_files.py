"""Token ids as binary files with keyed access.

Documents are written in ascending ``doc_id`` order to one pair of files for each range of ids:

- ``NAME.ids``: nothing but the token ids, little-endian and unsigned, document after document. An
  id takes two bytes if the vocabulary allows it, else four.
- ``NAME.idx``: six counts (documents, levels, bytes of bits, bytes of an id, two spare), then the level sizes
  and bits of a minimal perfect hash, and for each of its entries a fingerprint of the key and
  the document's first id and number of ids in the first file.

Finding a document reads one entry, whatever the size of the file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.expressions import range_index
from civicflow.llm.key_index import KeyIndex
from civicflow.llm.staging import stage
from civicflow.llm.tokens import default_tokenizer, encoder
from civicflow.session import work_dir

END = 2
NULL_KEY = -(2**63)  # a null doc_id's key, which also sorts first
READ_ROWS = 500
MANIFEST = "path string, first_key bigint, n_docs bigint, n_ids bigint"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, end: int = END) -> DataFrame:
    """Write all texts' ids, each with the id ``end`` behind it; return one row for each file pair.

    ``folder`` is a path or URI that all executors reach. Null text counts as empty. Rows that
    share a ``doc_id`` follow one another and are read as one document. A task that is run again
    writes new files; only those in the returned table count.
    """
    path = tokenizer or default_tokenizer()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = 2 if max(end, encoder(path).tokenizer.get_vocab_size() - 1) < 1 << 16 else 4
        store, root = fs.FileSystem.from_uri(folder)
        name = f"{root}/{uuid.uuid4().hex}"
        out, keys, sizes = None, [], []
        for batch in batches:
            if out is None:
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(f"{name}.ids")
            for key, ids in zip(batch["key"].to_pylist(), encoder(path).encode(batch["text"])):
                numbers = np.append(np.frombuffer(ids.as_buffer(), "<u4"), end)
                out.write(numbers.astype(f"<u{width}").tobytes())
                if keys and keys[-1] == key:
                    sizes[-1] += len(numbers)
                else:
                    keys.append(key)
                    sizes.append(len(numbers))
        if out is None:
            return
        out.close()
        _write_index(store, f"{name}.idx", np.array(keys, np.int64), np.array(sizes, "<u8"), width)
        yield pa.RecordBatch.from_pylist([
            {"path": name, "first_key": keys[0], "n_docs": len(keys), "n_ids": sum(sizes)}
        ])

    keyed = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_KEY)).alias("key"), "text")
    files = keyed.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(write, MANIFEST)
    return stage(files, "token-files")


def _write_index(store: fs.FileSystem, path: str, keys: np.ndarray, sizes: np.ndarray, width: int) -> None:
    index = KeyIndex.build(keys)
    at = index.find(keys)
    places = np.zeros((len(keys), 2), "<u8")
    places[at, 0], places[at, 1] = np.cumsum(sizes) - sizes, sizes
    counts = np.array([len(keys), len(index.sizes), len(index.bits), width, 0, 0], "<u8")
    with store.open_output_stream(path) as out:
        for part in (counts, index.sizes, index.bits, index.fingerprints, places):
            out.write(part.tobytes())


class TokenFile:
    """Keyed access to one pair of files."""

    def __init__(self, folder: str, path: str):
        store, _ = fs.FileSystem.from_uri(folder)
        with store.open_input_stream(f"{path}.idx") as source:
            data = source.read()
        docs, levels, bits, self.width = (int(n) for n in np.frombuffer(data, "<u8", 4))
        at = 48 + 8 * levels
        self.index = KeyIndex(
            np.frombuffer(data, "<u8", levels, 48), np.frombuffer(data, np.uint8, bits, at),
            np.frombuffer(data, "<u4", docs, at + bits),
        )
        self.places = np.frombuffer(data, "<u8", 2 * docs, at + bits + 4 * docs).reshape(-1, 2)
        self.ids = store.open_input_file(f"{path}.ids")

    def read(self, keys: np.ndarray) -> Iterator[tuple[int, bytes] | None]:
        """(first id's place, ids as 32-bit numbers) of each key, or None for a key that is not there."""
        for number in self.index.find(keys).tolist():
            if number < 0:
                yield None
                continue
            start, size = (int(n) for n in self.places[number])
            found = np.frombuffer(self.ids.read_at(self.width * size, self.width * start), f"<u{self.width}")
            yield start, found.astype("<u4").tobytes()


@lru_cache(maxsize=2)
def _opened(folder: str, path: str) -> TokenFile:
    return TokenFile(folder, path)


def read_token_files(files: DataFrame, folder: str, wanted: DataFrame) -> DataFrame:
    """doc_id, start and ids (BINARY) of each ``wanted`` doc_id found in the files.

    ``start`` counts the ids of all documents before it. Only the list of files goes through the
    driver.
    """
    listed = files.orderBy("first_key").collect()
    firsts, paths = [r["first_key"] for r in listed], [r["path"] for r in listed]
    before = np.cumsum([0, *(r["n_ids"] for r in listed)]).tolist()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), READ_ROWS):
                part = batch.slice(lo, READ_ROWS)
                numbers, keys = part["file"].to_numpy(), part["key"].to_numpy()
                rows = []
                for number in np.unique(numbers).tolist():
                    here = keys[numbers == number]
                    found = _opened(folder, paths[number]).read(here)
                    rows += [(k, before[number] + f[0], f[1]) for k, f in zip(here.tolist(), found) if f]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows) if rows else ((), (), ()), (pa.int64(), pa.int64(), pa.binary()))],
                    ["key", "start", "ids"],
                )

    keyed = wanted.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_KEY)).alias("key"))
    placed = keyed.withColumn("file", range_index(F.col("key"), firsts) if firsts else F.lit(0))
    # A fixed number of tasks: the keys are few bytes, but each stands for a document to be read.
    return (
        placed.repartition(max(1, len(firsts)), "file").sortWithinPartitions("file", "key")
        .mapInArrow(read, "key bigint, start bigint, ids binary")
        .select(F.when(F.col("key") != NULL_KEY, F.col("key")).alias("doc_id"), "start", "ids")
    )


def round_trip(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write all documents below the cluster's shared folder and read each one back by its key."""
    folder = work_dir(docs.sparkSession, "llm-token-ids")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    return read_token_files(write_token_files(docs, folder, tokenizer), folder, docs.select("doc_id"))
