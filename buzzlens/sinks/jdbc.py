"""Keyed JDBC tables loaded all or nothing.

Spark's JDBC writer commits per partition, so a failed load could leave part of a
table behind. ``load_table`` therefore writes the rows in parallel into a fresh staging
table, then moves them into the keyed table with one ``INSERT ... SELECT`` in a single
transaction, and drops the staging table. Before that, the rows are checked against
the target's key and 32-bit columns; any violation stops the load before a write.

Values travel as bound JDBC parameters, so quotes in text never reach SQL text.
The DDL is issued directly because Spark's writer cannot declare a primary key.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructType, TimestampNTZType

from buzzlens.operators.checks import key_violations
from buzzlens.schemas import conform


@dataclass(frozen=True)
class Dialect:
    name: str
    key_text: str
    text: str
    integer: str
    double: str
    timestamp: str
    finite_doubles_only: bool


POSTGRES = Dialect("postgresql", "VARCHAR", "TEXT", "INT", "DOUBLE PRECISION", "TIMESTAMP", False)
# Derby stands in for a server in tests. Spark binds a NULL string as a CLOB there, so
# nullable text is CLOB; a key must be VARCHAR. Derby cannot store Infinity or NaN.
DERBY = Dialect("derby", "VARCHAR(1024)", "CLOB", "INT", "DOUBLE", "TIMESTAMP", True)


def dialect_of(url: str) -> Dialect:
    if url.startswith("jdbc:derby:"):
        return DERBY
    if url.startswith("jdbc:postgresql:"):
        return POSTGRES
    raise ValueError(f"unsupported JDBC URL: {url.split(':')[:2]}")


def create_table_sql(
    name: str, schema: StructType, key: str, dialect: Dialect, primary: bool = True
) -> str:
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, StringType):
            t = dialect.key_text if f.name == key else dialect.text
        elif isinstance(f.dataType, LongType):
            t = dialect.integer
        elif isinstance(f.dataType, DoubleType):
            t = dialect.double
        elif isinstance(f.dataType, TimestampNTZType):
            t = dialect.timestamp
        else:
            raise ValueError(f"no column type for {f.dataType}")
        cols.append(f"{f.name} {t}{' PRIMARY KEY' if primary and f.name == key else ''}")
    return f"CREATE TABLE {name} ({', '.join(cols)})"


class Database:
    """A JDBC database reached from the Spark driver for DDL and the final move."""

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str] | None = None):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.dialect = dialect_of(url)

    def _connect(self):
        jvm = self.spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, v)
        return jvm.java.sql.DriverManager.getConnection(self.url, props)

    def execute(self, *statements: str) -> None:
        """Run statements in one transaction; roll back all of them on any error."""
        conn = self._connect()
        try:
            conn.setAutoCommit(False)
            st = conn.createStatement()
            try:
                for s in statements:
                    st.execute(s)
                conn.commit()
            except Exception:
                conn.rollback()
                raise
            finally:
                st.close()
        finally:
            conn.close()

    def table_exists(self, name: str) -> bool:
        conn = self._connect()
        try:
            meta = conn.getMetaData()
            for candidate in (name, name.upper(), name.lower()):
                rs = meta.getTables(None, None, candidate, None)
                found = rs.next()
                rs.close()
                if found:
                    return True
            return False
        finally:
            conn.close()

    def create_if_absent(self, name: str, schema: StructType, key: str, primary: bool = True) -> bool:
        """Create the (keyed) table when it does not exist; True when created."""
        if self.table_exists(name):
            return False
        self.execute(create_table_sql(name, schema, key, self.dialect, primary))
        return True

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """The table as a DataFrame; with ``schema``, columns named and typed by it
        (databases fold unquoted names to upper or lower case)."""
        df = self.spark.read.jdbc(self.url, name, properties=self.properties)
        return conform(df, schema) if schema is not None else df


def _storable(df: DataFrame, dialect: Dialect) -> DataFrame:
    if not dialect.finite_doubles_only:
        return df
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, DoubleType):
            c = F.when(~F.isnan(c) & (F.abs(c) != float("inf")), c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


@dataclass
class LoadResult:
    table: str
    loaded: bool
    rows: int
    violations: int


def load_table(
    db: Database,
    name: str,
    rows: DataFrame,
    schema: StructType,
    key: str,
    batch_size: int = 10_000,
) -> LoadResult:
    """Append ``rows`` to the keyed table ``name`` all or nothing.

    The rows are conformed to ``schema`` by name. Key and range violations against the
    table's current content are counted first; with any, nothing is written.
    """
    data = conform(rows, schema)
    int_columns = [f.name for f in schema.fields if isinstance(f.dataType, LongType)]
    current = db.read(name, schema)
    n_violations = key_violations(data, current.select(key), key=key, int_columns=int_columns).count()
    if n_violations:
        return LoadResult(name, False, 0, n_violations)
    staging = f"{name}_staging_{uuid.uuid4().hex[:12]}"
    db.create_if_absent(staging, schema, key, primary=False)
    try:
        (
            _storable(data, db.dialect)
            .write.option("batchsize", str(batch_size))
            .option("isolationLevel", "READ_COMMITTED")
            .jdbc(db.url, staging, mode="append", properties=db.properties)
        )
        staged = db.read(staging).count()
        cols = ", ".join(f.name for f in schema.fields)
        db.execute(f"INSERT INTO {name} ({cols}) SELECT {cols} FROM {staging}")
    finally:
        db.execute(f"DROP TABLE {staging}")
    return LoadResult(name, True, staged, 0)


def replace_content(db: Database, name: str, rows: DataFrame, schema: StructType, key: str) -> int:
    """Replace all rows of table ``name`` with ``rows`` in one transaction.

    The rows are written in parallel to a fresh staging table; then one transaction
    deletes the old content and inserts the staged rows, so readers see either the old
    or the new table, never a mix. Returns the number of rows now in the table.
    """
    data = conform(rows, schema)
    staging = f"{name}_staging_{uuid.uuid4().hex[:12]}"
    db.create_if_absent(staging, schema, key, primary=False)
    try:
        _storable(data, db.dialect).write.jdbc(db.url, staging, mode="append", properties=db.properties)
        staged = db.read(staging).count()
        cols = ", ".join(f.name for f in schema.fields)
        db.execute(f"DELETE FROM {name}", f"INSERT INTO {name} ({cols}) SELECT {cols} FROM {staging}")
    finally:
        db.execute(f"DROP TABLE {staging}")
    return staged
