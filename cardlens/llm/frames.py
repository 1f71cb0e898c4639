"""DataFrame and Column helpers shared by the corpus operators."""

import pickle
import uuid
from collections.abc import Callable

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.session import ensure_parallelism, pin, using_settings
from cardlens.sources.folders import Folder

# Whitespace characters that delimit words, and a regex that matches one word.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

_FREE_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 << 20


def checkpoint_table(table: DataFrame) -> DataFrame:
    """Checkpoint ``table`` to shared storage and clean up its upstream shuffle files."""
    with using_settings(table.sparkSession, _FREE_SHUFFLE_FILES):
        return pin(table.select("*"))


def checkpoint_to_scratch(table: DataFrame, scratch: Folder) -> DataFrame:
    """Like ``checkpoint_table``, but the data is deleted along with the ``scratch`` folder."""
    with using_settings(table.sparkSession, _FREE_SHUFFLE_FILES):
        return scratch.write(uuid.uuid4().hex, table.select("*"))


def prepare_for_arrow(texts: DataFrame) -> DataFrame:
    """Prepare a stored table of texts for processing in small Arrow batches on all cores.

    Spark's default batch size is far too large for long texts, since the JVM and Python each hold
    several copies of a batch. This sets a limit unless the session already has one. The setting is
    not restored afterwards because results are evaluated lazily.
    """
    conf = texts.sparkSession.conf
    if conf.get(_ARROW_BATCH_SETTING, None) is None:
        conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)
    return ensure_parallelism(texts)


def broadcast_with_classes(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size ``value`` and its classes via cloudpickle, like Spark task code."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def temp_column_name(table: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``table``."""
    return "_" * (1 + max(map(len, table.columns)))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if lambdas in ``func`` refer to it."""
    return F.transform(F.array(value), lambda x: func(x))[0]
