"""Position spells maintained from a stream of staged rows.

The stream's state holds every person's months: for each title staged in a month, its
smallest source position and highest salary. A batch changes the months that it has rows
for. The months then go through the batch spell operator, and the table of current spells
is written anew. Late rows for old months therefore split, merge or re-price spells, and
the table always equals the batch result over all rows so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from payledger.operators.history import month_titles, spells_of_titles
from payledger.operators.people import PERSON
from payledger.sources.tables import MONEY, STAGING_SCHEMA, empty_table
from payledger.sources.writes import add_write, finished_writes

SPELLS_SCHEMA = T.StructType(
    [
        *[STAGING_SCHEMA[c] for c in (*PERSON, "posicion")],
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("salary", MONEY),
    ]
)
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
# Keeps the state on the executors' disks, so that it may outgrow their memory.
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_spell_stream(
    spark: SparkSession,
    incoming: str,
    spells: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start maintaining spells from staged-row files landing in ``incoming``.

    ``spells`` holds the table of current spells; progress and the persons' states are
    kept in ``checkpoint``. A stopped stream resumes from there: a batch whose table was
    finished is not written again. A batch takes all files that have landed, or at most
    ``files_per_batch``.
    """
    source = spark.readStream.schema(STAGING_SCHEMA)
    if files_per_batch:
        source = source.option("maxFilesPerTrigger", files_per_batch)
    titles = month_titles(source.parquet(incoming).where(F.col("posicion").isNotNull()), PERSON, "posicion")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if _last_batch(spark, spells) < batch_id:
            add_write(spells_of_titles(batch), f"{spells}/batch={batch_id}")

    writer = titles.writeStream.outputMode("complete").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(_STATE_STORE, before)


def _last_batch(spark: SparkSession, spells: str) -> int:
    """Number of the last batch whose table was finished, -1 before the first."""
    paths = finished_writes(spark, f"{spells}/batch=*")
    return max((int(p.rsplit("/batch=", 1)[1].split("/")[0]) for p in paths), default=-1)


def current_spells(spark: SparkSession, spells: str) -> DataFrame:
    """The table of current spells, as the last finished batch left it."""
    last = _last_batch(spark, spells)
    if last < 0:
        return empty_table(spark, SPELLS_SCHEMA)
    return spark.read.schema(SPELLS_SCHEMA).parquet(*finished_writes(spark, f"{spells}/batch={last}"))
