"""Parallel loads into relational database tables, committed in a single transaction.

Spark's JDBC writer commits per partition, and a retried task can insert duplicate rows. Executors
therefore write to staging tables, whose row counts are verified. One database transaction then
copies them into the target tables and records the load. If the database rejects a copy, its row
range is bisected to isolate the bad rows, so each costs a few statements without failing the load.
"""

import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    CharType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
    VarcharType,
)

from wellatlas.frames import (
    FLOATING_TYPES,
    create_literal_df,
    materialize,
    materialize_and_measure,
    quoted,
)
from wellatlas.operators.joins import lookup_join
from wellatlas.operators.validation import Rule
from wellatlas.sinks.loading import align_columns_by_position

BATCH_ROWS = 10_000
MAX_CONNECTIONS = 8
MAX_STAGING_ATTEMPTS = 3
JDBC_SMALLINT = 5
LOAD_LOG_TABLE = "wellatlas_loads"
ROW_NO_COLUMN = "staged_row_no"

# SQLSTATE classes for data exceptions and constraint violations, and their most common codes.
REJECT_SQLSTATE_CLASSES = ("22", "23")
REJECT_REASONS_BY_SQLSTATE = {
    "23502": "not_null",
    "23503": "foreign_key",
    "23505": "duplicate_key",
    "23513": "check",
    "23514": "check",
}


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    connections: int = MAX_CONNECTIONS,
) -> None:
    """Append to an existing table in batches, matching columns by position. This is not atomic."""
    properties = dict(properties or {})
    target_schema = df.sparkSession.read.jdbc(url, table, properties=properties).schema
    writer = align_columns_by_position(df, target_schema).write.options(
        batchsize=BATCH_ROWS, numPartitions=connections
    )
    writer.jdbc(url, table, "append", properties)


class JdbcStore:
    """Table store for the database at ``url``. ``properties`` holds credentials and JDBC options."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = MAX_CONNECTIONS,
        accepts_infinity: bool = False,
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.connections = connections
        self.accepts_infinity = accepts_infinity
        try:
            self.read(LOAD_LOG_TABLE)
        except (Py4JJavaError, PySparkException):
            # The primary key prevents a load from being committed twice, even concurrently.
            self.execute(
                f"CREATE TABLE {LOAD_LOG_TABLE} (load_id VARCHAR(200) NOT NULL PRIMARY KEY)"
            )

    def create_tables(self, schemas: dict[str, StructType]) -> None:
        """Create any missing tables, empty and with Spark's default column types."""
        for table, schema in schemas.items():
            empty_df = create_literal_df(self.spark, [], schema)
            empty_df.write.jdbc(self.url, table, "ignore", self.properties)

    def read(self, table: str) -> DataFrame:
        """Read the table's committed rows over a single connection."""
        return self.spark.read.jdbc(self.url, table, properties=self.properties)

    def count(self, table: str) -> int:
        """Return the table's row count, pushing the aggregation down to the database."""
        count_query = f"(SELECT SUM(CAST(1 AS DECIMAL(19))) AS n FROM {table}) counted"
        return int(self.read(count_query).first()[0] or 0)

    def constraints(self, table: str, columns: Sequence[str]) -> list[Rule]:
        """Derive validation rules for the source ``columns`` from the table's column definitions."""
        schema = self.read(table).schema
        rules = []
        with self.connection() as connection:
            result_set = connection.createStatement().executeQuery(
                f"SELECT * FROM {table} WHERE 1 = 0"
            )
            metadata = result_set.getMetaData()
            for position, (name, field) in enumerate(zip(columns, schema), start=1):
                quoted_name, max_length = quoted(name), metadata.getPrecision(position)
                if not metadata.isNullable(position):
                    rules.append(Rule(f"{name}_missing", f"{quoted_name} IS NULL"))
                if (
                    isinstance(field.dataType, (StringType, VarcharType, CharType))
                    and max_length > 0
                ):
                    rules.append(
                        Rule(
                            f"{name}_too_long", f"length({quoted_name}) > {max_length}"
                        )
                    )
                if (
                    isinstance(field.dataType, FLOATING_TYPES)
                    and not self.accepts_infinity
                ):
                    rules.append(
                        Rule(f"{name}_infinite", f"abs({quoted_name}) = double('inf')")
                    )
                if isinstance(field.dataType, (IntegralType, DecimalType)):
                    # Spark reads SMALLINT as IntegerType, which would hide its narrower range.
                    is_smallint = metadata.getColumnType(position) == JDBC_SMALLINT
                    target_type = (
                        "smallint" if is_smallint else field.dataType.simpleString()
                    )
                    cast_fails = f"try_cast({quoted_name} AS {target_type}) IS NULL"
                    rules.append(
                        Rule(
                            f"{name}_out_of_range",
                            f"{quoted_name} IS NOT NULL AND {cast_fails}",
                        )
                    )
        return rules

    def primary_key(self, table: str, columns: Sequence[str]) -> list[str]:
        """Return the source ``columns`` that map by position to the table's primary key."""
        with self.connection() as connection:
            metadata = connection.getMetaData()
            identifier = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            )
            identifier = (
                table.lower() if metadata.storesLowerCaseIdentifiers() else identifier
            )
            schema_name, _, table_name = identifier.rpartition(".")
            result_set = metadata.getPrimaryKeys(None, schema_name or None, table_name)
            key_columns = set()
            while result_set.next():
                key_columns.add(result_set.getString("COLUMN_NAME"))
        return [
            source
            for source, target in zip(columns, self.read(table).columns)
            if target in key_columns
        ]

    def is_committed(self, load_id: str) -> bool:
        """Return whether the given load has been committed."""
        load_log = self.read(LOAD_LOG_TABLE)
        return not load_log.filter(load_log[0] == load_id).isEmpty()

    @contextmanager
    def transaction(self, load_id: str) -> Iterator["JdbcTransaction"]:
        """Open a transaction that commits all appends on success and rolls back on error."""
        with self.connection() as connection:
            connection.setAutoCommit(False)
            txn = JdbcTransaction(self, connection)
            try:
                yield txn
                log_insert = connection.prepareStatement(
                    f"INSERT INTO {LOAD_LOG_TABLE} VALUES (?)"
                )
                log_insert.setString(1, load_id)
                log_insert.execute()
                connection.commit()
            except BaseException:
                connection.rollback()
                raise
            finally:
                txn.drop_staging_tables()

    def execute(self, statement: str) -> None:
        """Execute a single SQL statement in the database."""
        with self.connection() as connection:
            connection.createStatement().execute(statement)

    def connection(self) -> closing[JavaObject]:
        """Open a JDBC connection for statements that Spark's writer cannot issue."""
        java_properties = getattr(self.spark._jvm, "java.util.Properties")()
        for name, value in self.properties.items():
            java_properties.setProperty(name, value)
        driver_manager = getattr(self.spark._jvm, "java.sql.DriverManager")
        return closing(driver_manager.getConnection(self.url, java_properties))


class JdbcTransaction:
    """The staged appends of a single load."""

    def __init__(self, store: JdbcStore, connection: JavaObject):
        self._store = store
        self._connection = connection
        self._one_at_a_time = threading.Lock()
        self._staging_tables: list[str] = []
        self._refusals: dict[str, list[DataFrame]] = {}

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Insert into an existing table, matching columns by position, and return accepted rows."""
        store = self._store
        quoted_columns = list(map(quoted, rows.columns))
        target_schema = store.read(table).schema
        numbered, row_count, _ = materialize_and_measure(
            rows.withColumn(ROW_NO_COLUMN, F.monotonically_increasing_id())
        )
        staging_table = self._fill(
            align_columns_by_position(
                numbered, StructType(list(target_schema)).add(ROW_NO_COLUMN, "long")
            ),
            row_count,
        )
        reject_table = self._new_name()
        store.execute(
            f"CREATE TABLE {reject_table} (row_no DECIMAL(19), reason VARCHAR(40))"
        )
        self._staging_tables.append(reject_table)
        with self._one_at_a_time:
            self._copy(staging_table, table, target_schema.names, reject_table)
        if store.count(reject_table):
            reasons = store.read(reject_table).toDF(ROW_NO_COLUMN, "reject_reason")
            reasons = reasons.withColumn(
                ROW_NO_COLUMN, F.col(ROW_NO_COLUMN).cast("long")
            )
            with_reasons = materialize(
                lookup_join(numbered, reasons, [ROW_NO_COLUMN], "left")
            )
            rejected = with_reasons.filter(F.isnotnull("reject_reason")).drop(
                ROW_NO_COLUMN
            )
            self._refusals.setdefault(table, []).append(rejected)
            numbered = with_reasons.filter(F.isnull("reject_reason"))
        return align_columns_by_position(numbered.select(quoted_columns), target_schema)

    def refusals(self, table: str) -> list[DataFrame]:
        """Return the appended rows that the database rejected, with their ``reject_reason``."""
        return self._refusals.get(table, [])

    @staticmethod
    def _new_name() -> str:
        return f"staging_{uuid.uuid4().hex[:20]}"

    def _fill(self, rows: DataFrame, expected_count: int) -> str:
        """Write each row exactly once to a new staging table and return the table's name."""
        store = self._store
        for _ in range(MAX_STAGING_ATTEMPTS):
            staging_table = self._new_name()
            store.create_tables({staging_table: rows.schema})
            self._staging_tables.append(staging_table)
            write_jdbc(
                rows, store.url, staging_table, store.properties, store.connections
            )
            # Task retries can only add rows, so a matching count proves there are no duplicates.
            if store.count(staging_table) == expected_count:
                return staging_table
        raise RuntimeError("Retried tasks kept doubling the staged rows.")

    def _copy(
        self, staging_table: str, table: str, columns: Sequence[str], reject_table: str
    ) -> None:
        """Insert the staged rows into ``table``, recording rejected rows in ``reject_table``."""
        connection = self._connection
        statement = self._connection.createStatement()
        quote = connection.getMetaData().getIdentifierQuoteString()
        row_no, *quoted_columns = (
            quote + name.replace(quote, 2 * quote) + quote
            for name in (ROW_NO_COLUMN, *columns)
        )
        pending_ranges = [(0, 2**63 - 1)]
        has_index = False
        while pending_ranges:
            from_clause = "FROM {} WHERE {} BETWEEN {} AND {}".format(
                staging_table, row_no, *pending_ranges.pop()
            )
            savepoint = connection.setSavepoint()
            try:
                statement.execute(
                    f"INSERT INTO {table} SELECT {', '.join(quoted_columns)} {from_clause}"
                )
                continue
            except Py4JJavaError as error:
                sql_state = error.java_exception.getSQLState() or ""
                if not sql_state.startswith(REJECT_SQLSTATE_CLASSES):
                    raise
            connection.rollback(savepoint)
            if not has_index:
                statement.execute(
                    f"CREATE INDEX {self._new_name()} ON {staging_table} ({row_no})"
                )
                has_index = True
            bounds = statement.executeQuery(
                f"SELECT MIN({row_no}), MAX({row_no}) {from_clause}"
            )
            bounds.next()
            first, last = bounds.getLong(1), bounds.getLong(2)
            if first < last:
                pending_ranges += [
                    ((first + last) // 2 + 1, last),
                    (first, (first + last) // 2),
                ]
            else:
                reason = REJECT_REASONS_BY_SQLSTATE.get(
                    sql_state, f"refused_{sql_state}"
                )
                self._store.execute(
                    f"INSERT INTO {reject_table} VALUES ({first}, '{reason}')"
                )

    def drop_staging_tables(self) -> None:
        """Drop only the staging tables created by this transaction."""
        for staging_table in self._staging_tables:
            self._store.execute(f"DROP TABLE {staging_table}")
