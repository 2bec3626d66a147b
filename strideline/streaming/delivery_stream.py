"""Track which uploaded files have arrived completely, from streams of uploads, lines and closing notes.

Each micro-batch leaves a small table under its batch id: ids, line counts per
upload, or announced counts.  A replayed batch overwrites its own, so no line
counts twice.  A refresh combines them into a new version of the delivery table,
which a marker commits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideline.plans.workspace import Workspace, workspace_for
from strideline.sources import store
from strideline.sources.tables import read_stream

# What a micro-batch of each table leaves behind.
STAGED = {
    "uploads": "upload_id long",
    "upload_lines": "upload_id long, lines long",
    "upload_manifests": "upload_id long, announced long",
}


def _reduced(name: str, batch: DataFrame) -> DataFrame:
    if name == "uploads":
        return batch.select("upload_id").distinct()
    if name == "upload_lines":
        return batch.groupBy("upload_id").agg(F.count(F.lit(1)).alias("lines"))
    return batch.groupBy("upload_id").agg(F.max("line_count").alias("announced"))


class DeliveryStream:
    def __init__(self, ws: Workspace, name: str = "stream-delivery"):
        self.ws = ws
        self.spark = ws.spark
        self.root = ws.path(name)

    def on_batch(self, name: str, batch: DataFrame, batch_id: int) -> None:
        _reduced(name, batch).write.mode("overwrite").parquet(f"{self.root}/staged/{name}/batch={batch_id}")

    def start(self, tables_dir: str) -> list:
        """Read everything available of the three tables, each as a stream."""
        return [
            read_stream(self.spark, tables_dir, name)
            .writeStream.foreachBatch(lambda batch, batch_id, name=name: self.on_batch(name, batch, batch_id))
            .option("checkpointLocation", f"{self.root}/ckpt/{name}")
            .trigger(availableNow=True)
            .start()
            for name in STAGED
        ]

    def _staged(self, name: str) -> DataFrame:
        path = f"{self.root}/staged/{name}"
        if not store.exists(self.spark, path):
            return self.spark.createDataFrame([], STAGED[name])
        return self.spark.read.schema(STAGED[name]).parquet(f"{path}/batch=*")

    def refresh(self) -> DataFrame:
        """Store and return the state of every upload whose record has arrived."""
        lines = self._staged("upload_lines").groupBy("upload_id").agg(F.sum("lines").alias("received_lines"))
        notes = self._staged("upload_manifests").groupBy("upload_id").agg(F.max("announced").alias("announced_lines"))
        found = self._staged("uploads").distinct().join(lines, "upload_id", "left").join(notes, "upload_id", "left")
        received, announced = F.coalesce("received_lines", F.lit(0)), F.col("announced_lines")
        state = (
            F.when(announced.isNull(), "unannounced")
            .when(received < announced, "incomplete")
            .when(received == announced, "complete")
            .otherwise("surplus")
        )
        version = len(store.markers(self.spark, f"{self.root}/commits"))
        result = found.select("upload_id", received.alias("received_lines"), "announced_lines", state.alias("state"))
        result.write.mode("overwrite").parquet(f"{self.root}/deliveries/version={version}")
        store.write_marker(self.spark, f"{self.root}/commits/{version}", "done")
        return self.deliveries()

    def deliveries(self) -> DataFrame:
        """The latest committed version of the delivery table."""
        version = store.markers(self.spark, f"{self.root}/commits")[-1]
        return self.spark.read.parquet(f"{self.root}/deliveries/version={version}")


def stream_upload_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the three streams over all that is new and return the state of every upload."""
    ws = workspace_for(spark, tables_dir, incremental=True)
    job = DeliveryStream(ws)
    with ws.lock_for("step:delivery-stream"):
        for query in job.start(tables_dir):
            query.awaitTermination()
        return job.refresh()
