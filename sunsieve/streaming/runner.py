"""Connects a stream to a warehouse, one published step per micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sunsieve.session import materialize
from sunsieve.sources.schemas import TABLES
from sunsieve.sources.warehouse import Warehouse


def read_parquet_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A stream of the Parquet files that appear in ``folder``, with the columns of ``table``."""
    return spark.readStream.schema(TABLES[table].schema).parquet(folder)


@dataclass(frozen=True)
class StreamRunner:
    """Runs streams until they have caught up, or with an ``interval`` such as "1 minute" for ever.

    Spark offers a batch again if it stopped before noting it as done. The batch number is the key
    of the warehouse step, so a batch that was already published is then skipped.
    """

    warehouse: Warehouse
    clock: Callable[[], datetime] = datetime.now
    interval: str | None = None

    def start(
        self,
        stream: DataFrame,
        job: Callable[..., None],
        *arguments: Any,
        name: str = "main",
        stateful: bool = False,
    ) -> StreamingQuery:
        """Run ``job(step, batch, *arguments)`` on each batch, resuming where it last stopped.

        ``name`` tells apart streams that feed the same job. The batches of a ``stateful`` stream
        are the rows that changed. Computing one advances the state, so that happens exactly once,
        even if the job has published it before.
        """

        def publish(batch: DataFrame, batch_no: int) -> None:
            rows = materialize(batch) if stateful else batch
            self.warehouse.apply(
                job, self.clock(), rows, *arguments, key=f"{name}-{batch_no}"
            )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream.writeStream.foreachBatch(publish)
            .option(
                "checkpointLocation",
                f"{self.warehouse.root}/streams/{job.__name__}-{name}",
            )
            .outputMode("update" if stateful else "append")
            .trigger(**trigger)
            .start()
        )
