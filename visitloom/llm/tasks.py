"""Helpers for running NumPy code in Spark tasks: broadcasting models and splitting texts into size-bounded chunks."""

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from visitloom.llm.ragged import split_by_size

MEGABYTE = 1 << 20


class _PickleWithClasses:
    """Wrapper that serializes a value and its classes with cloudpickle, and unpickles as the unwrapped value."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model whose size is bounded by its parameters. Python workers cache it across tasks."""
    return spark.sparkContext.broadcast(_PickleWithClasses(model))


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` as a string."""
    return docs_df.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int
) -> Iterator[tuple[slice, pa.LargeBinaryArray]]:
    """Yield (row slice, UTF-8 texts) chunks of about `chunk_bytes`. Texts are never split, and nulls become empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    for start, end in split_by_size(pc.binary_length(texts).to_numpy(), chunk_bytes):
        yield slice(start, end), texts[start:end]
    # Workers are reused across tasks and would otherwise retain their peak memory through all later stages.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def apply_text_udf(
    func: Callable[[pa.LargeBinaryArray], tuple], schema_ddl: str, chunk_bytes: int
) -> Column:
    """Apply `func` to `text` as a struct-valued Arrow UDF. `func` maps a chunk to one array per `schema_ddl` field."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def analyse_batch(texts: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for _, chunk in iter_text_chunks(texts, chunk_bytes):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(func(chunk), arrow_type, strict=True)
            ]
            results.append(pa.StructArray.from_arrays(columns, fields=list(arrow_type)))
        return pa.concat_arrays(results)

    return F.arrow_udf(analyse_batch, schema)(F.col("text").cast("string"))
