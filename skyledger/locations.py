"""Open topics and tables from location strings, such as those passed on the command line."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

from skyledger.sinks.base import Table
from skyledger.sinks.documents import MongoCollection, open_json_table
from skyledger.sinks.folder_tables import CatalogTable, FolderTable, Partitioning
from skyledger.sinks.jdbc import DEFAULT_WRITERS, JdbcTable
from skyledger.sources.topics import FolderTopic, KafkaTopic, Topic

TOPIC_LOCATION_FORMATS = "kafka://SERVERS/TOPIC or a folder"
TABLE_LOCATION_FORMATS = "JDBC_URL#TABLE, catalog:FOLDER#NAME, MONGODB_URI#DATABASE.COLLECTION, json:FOLDER or a folder"

# Read credentials from environment variables to keep them out of process listings.
_CREDENTIAL_ENV_VARS = {
    "user": "SKYLEDGER_DB_USER",
    "password": "SKYLEDGER_DB_PASSWORD",
}


def open_topic(
    location: str,
    rows_per_file: int | None = None,
    options: Mapping[str, str] | None = None,
) -> Topic:
    """Open the topic at ``location``. ``rows_per_file`` applies to folders, and ``options`` to the Kafka connector."""
    if not location.startswith("kafka://"):
        return FolderTopic(location, rows_per_file=rows_per_file)
    servers, _, name = location.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://SERVERS/TOPIC, not {location}")
    return KafkaTopic(servers, name, dict(options or {}))


def open_table(
    spark: SparkSession,
    location: str,
    writers: int | None = None,
    jdbc_driver: str | None = None,
    partitioning: Partitioning = Partitioning(),
) -> Table:
    """Open the table at ``location``. ``writers`` defaults to one per task for plain folders and to three otherwise.

    ``jdbc_driver`` is the class name of a JDBC driver that does not register itself. ``partitioning`` applies to
    keyed tables stored in folders.
    """
    if location.startswith("jdbc:"):
        url, name = _split_location(location)
        credentials = {
            key: os.environ[var]
            for key, var in _CREDENTIAL_ENV_VARS.items()
            if var in os.environ
        }
        driver_options = {"driver": jdbc_driver} if jdbc_driver else {}
        return JdbcTable(
            spark, url, name, writers or DEFAULT_WRITERS, credentials | driver_options
        )
    if location.startswith(("mongodb://", "mongodb+srv://")):
        uri, name = _split_location(location)
        database, _, collection = name.partition(".")
        return MongoCollection(
            spark, uri, database, collection, writers or DEFAULT_WRITERS
        )
    if location.startswith("catalog:"):
        folder, name = _split_location(location.removeprefix("catalog:"))
        return CatalogTable(
            spark,
            name,
            folder,
            writers=writers or DEFAULT_WRITERS,
            partitioning=partitioning,
        )
    if location.startswith("json:"):
        return open_json_table(
            spark,
            location.removeprefix("json:"),
            writers=writers,
            partitioning=partitioning,
        )
    return FolderTable(spark, location, writers=writers, partitioning=partitioning)


def _split_location(location: str) -> tuple[str, str]:
    uri, _, name = location.rpartition("#")
    if not uri or not name:
        raise ValueError("the location must end in #NAME")
    return uri, name
