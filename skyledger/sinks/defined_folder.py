"""Base class for file-based tables, which store their table definition alongside the data files."""

import json
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from skyledger.folders import HadoopPath

FILE_OPTIONS = {"timeZone": "UTC"}


class SchemaFolder:
    """A directory of data files whose schema is defined in its ``_table.json``."""

    def __init__(
        self, spark: SparkSession, path: str | HadoopPath, file_format: str = "parquet"
    ):
        self.spark = spark
        self.folder = HadoopPath(spark, path)
        self.file_format = file_format

    @cached_property
    def _definition(self) -> dict:
        return json.loads((self.folder / "_table.json").read_text())

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self._definition["schema"])

    def _define(self, schema: StructType, **properties) -> None:
        normalized_schema = StructType(
            [StructField(field.name, field.dataType) for field in schema]
        ).toNullable()
        definition = {"schema": normalized_schema.jsonValue(), **properties}
        definition_path = self.folder / "_table.json"
        if not definition_path.exists():
            definition_path.write_text(json.dumps(definition))
        elif self._definition != definition:
            raise ValueError(
                f"{self.folder} already holds a table with other columns or keys, or other partitions"
            )
        self._definition = definition

    def _load(
        self, folders: Iterable[HadoopPath], schema: StructType, **options: str
    ) -> DataFrame:
        if paths := [str(folder) for folder in folders]:
            return self.spark.read.load(
                paths, self.file_format, schema, **FILE_OPTIONS, **options
            )
        return self.spark.createDataFrame([], schema).limit(0)
