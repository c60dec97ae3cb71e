"""Getting texts, models and files to the Python code that runs inside tasks."""

import pickle
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise, starmap
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import yearbook
from yearbook.errors import StoreError
from yearbook.sources import files

# Task functions travel with their code, so the library needn't be installed on the executors.
cloudpickle.register_pickle_by_value(yearbook)

SLICE_BYTES = 4 * 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a row of items into consecutive spans, whose sizes add up to no more than ``limit`` plus one item."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    return starmap(slice, pairwise([0, *cuts.tolist(), len(sizes)]))


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in consecutive slices of about `SLICE_BYTES`, with null as the empty text. No text is cut."""
    texts = texts.cast(pa.string()).fill_null("")
    for span in split_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES):
        yield texts[span]
        # Workers outlive their tasks, and Arrow would hold on to the most that any of them ever used.
        pa.default_memory_pool().release_unused()


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Have Spark hand rows to Python one slice at a time, unless the session names a batch size of its own."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES * 7 // 8)


def map_texts(
    text: Column | str, work: Callable[..., pa.Array], result_type: str, *arguments
) -> Column:
    """The column that ``work(texts, *arguments)`` computes slice by slice, which bounds its working memory."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [work(part, *arguments) for part in iter_text_slices(texts)]
        )

    apply.__name__ = work.__name__
    configure_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply, result_type)(text)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of checked size together with its code. Each Python worker unpacks it once."""
    return spark.sparkContext.broadcast(_BroadcastPayload(model))


def resolve_empty_folder(spark: SparkSession, folder: str) -> str:
    """The full name of a folder for tasks to write to, which must not hold anything yet."""
    if files.names(spark, str(folder)):
        raise StoreError(f"{folder} is not empty")
    return files.qualify_path(spark, str(folder))


def open_input(location: str) -> pa.NativeFile:
    """Open a file, named with its file system as Spark spells it, for reading its bytes as they are stored."""
    system, path = _resolve_filesystem(location)
    return system.open_input_file(path)


@contextmanager
def open_output(location: str) -> Iterator[pa.NativeFile]:
    """Write a file that appears under its name only once it is whole, so that its task may be lost or repeated."""
    system, path = _resolve_filesystem(location)
    folder = path.rpartition("/")[0]
    draft = f"{folder}/.draft-{uuid.uuid4().hex}"
    system.create_dir(folder)
    with system.open_output_stream(draft, compression=None, buffer_size=2**20) as file:
        yield file
    system.move(draft, path)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    # Hadoop and Arrow have different names for the same object store.
    uri = (
        "s3:" + location.removeprefix("s3a:")
        if location.startswith("s3a:")
        else location
    )
    return FileSystem.from_uri(quote(uri, safe=":/@"))


class _BroadcastPayload:
    """Unpickles as its content. Broadcasts use plain pickle, which would send a class's name without its code."""

    def __init__(self, content: object):
        self._content = content

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._content),)
