"""The Spark catalog namespace and tables that analysts query."""

import hashlib
import re
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sandtable.session import empty_table
from sandtable.sources.filesystem import Folder
from sandtable.sources.store import NUM_BUCKETS, Store, hash_bucket

DOCUMENTS_TABLE = "pdf_documents"
DIS_MESSAGES_TABLE = "dis_messages"
PROTOBUF_MESSAGES_TABLE = "protobuf_messages"
LOSSES_TABLE = "load_losses"

EXERCISE_TABLES = (DOCUMENTS_TABLE, DIS_MESSAGES_TABLE, PROTOBUF_MESSAGES_TABLE)
TABLE_SCHEMAS = {
    DOCUMENTS_TABLE: """
        exercise_id string, object_key string, document_name string, extracted_text string,
        status string, error_detail string, processed_at timestamp""",
    DIS_MESSAGES_TABLE: """
        exercise_id string, object_key string, byte_offset bigint, entity_id int, force_id int,
        kind int, latitude double, longitude double, altitude double, timestamp bigint,
        processed_at timestamp""",
    PROTOBUF_MESSAGES_TABLE: """
        exercise_id string, object_key string, byte_offset bigint, context bigint,
        client_id bigint, knowledge_id bigint, knowledge_group_id bigint, latitude double,
        longitude double, altitude double, timestamp bigint, status string,
        processed_at timestamp""",
    LOSSES_TABLE: """
        exercise_id string, source string, object_key string, reason string, amount bigint,
        unit string""",
}

_PARTITION_SPEC_TEMPLATE = (
    "PARTITION (exercise_bucket = {}, slice_no = {}, load_no = {})"
)


class Warehouse:
    """Exercise tables stored in one folder and registered under one namespace.

    The tables are Parquet, partitioned by ``exercise_bucket`` (``pmod(xxhash64(exercise_id), 16)``,
    but always 0 for the losses table), the files' ``slice_no``, and the ``load_no`` that last wrote
    the partition. The folder's store is the source of truth and the catalog is synced to it, so no
    data is lost with a catalog that does not persist across sessions. If ``namespace`` is omitted,
    it is derived from the path.
    """

    def __init__(self, spark: SparkSession, path: str, namespace: str | None = None):
        self.spark = spark
        self.store = Store(spark, path)
        digest = hashlib.sha256(self.store.path.encode()).hexdigest()
        self.namespace = namespace or f"exercises_{digest[:12]}"
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(?) LOCATION {_quote_sql_string(self.store.path)}",
            [self.namespace],
        )
        location = unquote(spark.catalog.getDatabase(self.namespace).locationUri)
        if Folder(spark, location).path != self.store.path:
            raise ValueError(
                f"the namespace {self.namespace} already belongs to {location}"
            )
        self.register()

    def exists(self, name: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self._qualified(name))

    def register(self) -> None:
        """Sync the catalog's partitions with the store, creating each table once it has data."""
        version = self.store.latest()
        for name in TABLE_SCHEMAS:
            locations = {
                _format_partition_spec(n, folder): folder
                for n, folder in version.partitions(name).items()
            }
            registered_specs = self._partitions(name) if self.exists(name) else set()
            if missing_specs := locations.keys() - registered_specs:
                clauses = [
                    f"{spec} LOCATION {_quote_sql_string(locations[spec])}"
                    for spec in missing_specs
                ]
                self._create(name)
                self._run(f"ALTER TABLE IDENTIFIER(?) ADD {' '.join(clauses)}", name)
            if stale_specs := registered_specs - locations.keys():
                self._run(
                    f"ALTER TABLE IDENTIFIER(?) DROP {', '.join(stale_specs)}", name
                )

    def read(
        self, name: str, buckets: Collection[Column | int] | None = None
    ) -> DataFrame:
        """The table's rows, or those of some exercise buckets; none if it does not exist."""
        if not self.exists(name):
            return empty_table(self.spark, TABLE_SCHEMAS[name])
        df = self.spark.table(self._qualified(name))
        if buckets is not None:
            df = df.filter(F.col("exercise_bucket").isin(list(buckets)))
        return df.drop("exercise_bucket", "slice_no", "load_no")

    def rows_of(self, name: str, exercise_id: str) -> DataFrame:
        """Read one exercise's rows from a table, scanning only that exercise's bucket."""
        df = self.read(name, [hash_bucket(F.lit(exercise_id))])
        return df.filter(F.col("exercise_id") == exercise_id)

    def sql(self, query: str) -> DataFrame:
        """Run a query that uses unqualified table names. Missing tables are created empty."""
        for name in TABLE_SCHEMAS:
            self._create(name)
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.namespace)
        try:
            return self.spark.sql(query)
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)

    def reset(self) -> None:
        """Drop the tables. Their data files become unreferenced but are not deleted."""
        with self.store.change() as version:
            version.tables.clear()
        for name in TABLE_SCHEMAS:
            self._run("DROP TABLE IF EXISTS IDENTIFIER(?)", name)

    def _create(self, name: str) -> None:
        self._run(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(?) ({TABLE_SCHEMAS[name]}) USING parquet "
            "PARTITIONED BY (exercise_bucket int, slice_no int, load_no int) "
            f"LOCATION {_quote_sql_string(f'{self.store.path}/{name}')}",
            name,
        )

    def _partitions(self, name: str) -> set[str]:
        specs = self._run("SHOW PARTITIONS IDENTIFIER(?)", name).collect()
        return {
            _PARTITION_SPEC_TEMPLATE.format(*re.findall(r"\d+", spec))
            for (spec,) in specs
        }

    def _run(self, statement: str, name: str) -> DataFrame:
        return self.spark.sql(statement, [self._qualified(name)])

    def _qualified(self, name: str) -> str:
        return f"{self.namespace}.{name}"


def _format_partition_spec(partition_id: int, folder: str) -> str:
    load_no = int(re.search(r"-(\d+)-\w+/[^/]+\Z", folder)[1])
    return _PARTITION_SPEC_TEMPLATE.format(
        partition_id % NUM_BUCKETS, partition_id // NUM_BUCKETS, load_no
    )


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
