"""Document store sinks that write one flat document per row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    concat_ws,
    count,
    explode,
    lit,
    sequence,
    sha2,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from skyledger.folders import HadoopPath
from skyledger.sinks.base import (
    DELETED_COLUMN,
    coalesce_to_writers,
    repartition_for_writers,
)
from skyledger.sinks.folder_tables import FolderTable

_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def open_json_table(
    spark: SparkSession, path: str | HadoopPath, **options
) -> FolderTable:
    """Open a collection stored as JSON Lines. ``options`` are passed to :class:`FolderTable`."""
    return FolderTable(spark, path, file_format="json", **options)


def with_deterministic_id(df: DataFrame, token: str) -> DataFrame:
    """Add an ``_id`` built from the batch token, the row's content hash and its index among duplicate rows."""
    counts_df = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    content_hash = sha2(to_json(struct(*df.columns), _LOSSLESS_JSON_OPTIONS), 256)
    numbered_df = counts_df.withColumn("_copy", explode(sequence(lit(1), "_copies")))
    return numbered_df.select(
        concat_ws("-", lit(token), content_hash, "_copy").alias("_id"), *df.columns
    )


class MongoCollection:
    """A :class:`~skyledger.sinks.base.Table` backed by MongoDB. Requires the MongoDB Connector for Spark 10.

    Documents are upserted by key, so writes are idempotent. Without keys the collection is append-only and uses
    a deterministic ``_id`` that is stable across retries.
    """

    def __init__(
        self,
        spark: SparkSession,
        uri: str,
        database: str,
        collection: str,
        writers: int | None = None,
    ):
        self.spark = spark
        self.writers = writers
        self.options = {
            "connection.uri": uri,
            "database": database,
            "collection": collection,
        }
        self._schema: StructType | None = None
        self._keys: Sequence[str] = ()

    def create(
        self,
        schema: StructType,
        keys: Sequence[str] = (),
        hidden: Sequence[str] = (),
        time_key: str | None = None,
    ) -> None:
        if hidden:
            raise ValueError("documents must show the fields that identify them")
        if DELETED_COLUMN in schema.names:
            raise ValueError("documents can be replaced, but not removed")
        self._schema, self._keys = schema, keys

    def write_options(self) -> dict[str, str]:
        return {
            "operationType": "replace",
            "idFieldList": ",".join(self._keys) or "_id",
            **self.options,
        }

    def write(self, df: DataFrame, token: str) -> None:
        repartitioned_df = repartition_for_writers(
            df if self._keys else with_deterministic_id(df, token), self.writers
        )
        documents_df = coalesce_to_writers(repartitioned_df, self.writers)
        documents_df.write.format("mongodb").mode("append").options(
            **self.write_options()
        ).save()

    def read(self) -> DataFrame:
        return (
            self.spark.read.format("mongodb")
            .options(**self.options)
            .load(schema=self._schema)
        )
