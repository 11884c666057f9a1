"""Cassandra-backed post table, accessed through the Spark Cassandra connector.

The connector must be on the classpath. It reads the host and credentials from the session's
``spark.cassandra.*`` settings.
"""

from contextlib import nullcontext
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from newsgauge.schemas import POST_KEY, STORED_POST
from newsgauge.scratch import cached
from newsgauge.sources.tables import (
    DELETED_COLUMN,
    Days,
    WriteResult,
    build_date_filter,
    count_rows_per_day,
)

CATALOG_CLASS = "com.datastax.spark.connector.datasource.CassandraCatalog"


class CassandraPostTable:
    """A ``PostStore`` that writes in append mode, since Cassandra upserts by primary key.

    Writers therefore need no lock. The connector's DataFrame writer cannot delete rows.
    """

    turn = nullcontext()
    can_delete = False

    def __init__(
        self,
        spark: SparkSession,
        keyspace: str,
        name: str,
        replication_factor: int = 1,
        catalog: str = "cassandra",
    ):
        self.spark = spark
        self.namespace = f"`{catalog}`.`{keyspace}`"
        self.identifier = f"{self.namespace}.`{name}`"
        self.replication_factor = replication_factor
        if spark.conf.get(f"spark.sql.catalog.{catalog}", None) is None:
            spark.conf.set(f"spark.sql.catalog.{catalog}", CATALOG_CLASS)

    def create(self) -> None:
        """Create the keyspace and table if missing, partitioned by day and clustered by time.

        Any missing columns are added to an existing table with an older schema.
        """
        partition_key, *clustering_columns = POST_KEY
        column_ddl = _format_column_ddl(STORED_POST.names)
        clustering_order = ",".join(f"{name}.asc" for name in clustering_columns)
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} WITH DBPROPERTIES "
            f"(class = 'SimpleStrategy', replication_factor = '{self.replication_factor}')"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.identifier} ({column_ddl}) USING cassandra "
            f"PARTITIONED BY ({partition_key}) TBLPROPERTIES (clustering_key = '{clustering_order}')"
        )
        existing_columns = self.spark.table(self.identifier).columns
        if missing_columns := [
            name for name in STORED_POST.names if name not in existing_columns
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.identifier} ADD COLUMNS ({_format_column_ddl(missing_columns)})"
            )

    def read(
        self, days: Days | None = None, changed_since: datetime | None = None
    ) -> DataFrame:
        df = self.spark.table(self.identifier).select(*STORED_POST.names)
        return df if days is None else df.filter(build_date_filter(df.post_date, days))

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching ``keys_df``. The connector runs a full-key inner join as lookups."""
        return (
            keys_df.select(*POST_KEY)
            .distinct()
            .join(self.read(count_rows_per_day(keys_df)), POST_KEY)
        )

    def upsert(self, changes_df: DataFrame) -> WriteResult:
        if DELETED_COLUMN in changes_df.columns:
            raise NotImplementedError(
                "The connector's DataFrame writer cannot delete rows."
            )
        write_columns = [
            name for name in STORED_POST.names if name in changes_df.columns
        ]
        with cached(changes_df.select(*write_columns)) as df:
            daily_counts = count_rows_per_day(df)
            if daily_counts:
                self._append(df)
        return WriteResult(sum(daily_counts.values()), sorted(daily_counts))

    def update(self, changes_df: DataFrame) -> WriteResult:
        """Update existing rows only, since writing an unmatched key would insert a row without content."""
        with cached(changes_df) as changes_df:
            return self.upsert(
                changes_df.join(self.matching(changes_df), POST_KEY, "left_semi")
            )

    def _append(self, df: DataFrame) -> None:
        df.writeTo(self.identifier).append()


def _format_column_ddl(column_names: list[str]) -> str:
    return ", ".join(
        f"{name} {STORED_POST[name].dataType.simpleString()}" for name in column_names
    )
