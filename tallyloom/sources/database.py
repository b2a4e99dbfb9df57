"""Relational database access over JDBC."""

from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.numeric import is_finite
from tallyloom.functions.text import null_to_empty
from tallyloom.session import is_single_process

URL_SETTING = "spark.tallyloom.jdbc.url"
USER_SETTING = "spark.tallyloom.jdbc.user"
PASSWORD_SETTING = "spark.tallyloom.jdbc.password"


@dataclass(frozen=True)
class Database:
    """Connection settings; ``properties`` are passed unchanged to Spark's JDBC source."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    batch_size: int = 500

    @classmethod
    def in_process(cls, spark: SparkSession, name: str = "tallyloom") -> "Database":
        """Return an embedded in-memory Derby database for a local-mode session."""
        # Derby would otherwise leave a log file in the working directory.
        spark.sparkContext.setSystemProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(f"jdbc:derby:memory:{name};create=true")

    @classmethod
    def at(cls, spark: SparkSession, url: str) -> "Database":
        """Return the database at ``url``, using credentials from the session configuration."""
        credentials = {
            "user": spark.conf.get(USER_SETTING, None),
            "password": spark.conf.get(PASSWORD_SETTING, None),
        }
        return cls(
            url,
            {name: value for name, value in credentials.items() if value is not None},
        )

    @classmethod
    def for_output(
        cls, spark: SparkSession, url: str | None = None
    ) -> "Database | None":
        """Use ``url`` or the configured URL; fall back to Derby in local mode, otherwise None."""
        url = url or spark.conf.get(URL_SETTING, None)
        if url:
            return cls.at(spark, url)
        return cls.in_process(spark) if is_single_process(spark) else None

    @classmethod
    def required(cls, spark: SparkSession, url: str | None = None) -> "Database":
        """Like :meth:`for_output`, but raise ``RuntimeError`` if no database is available."""
        database = cls.for_output(spark, url)
        if database is None:
            raise RuntimeError(
                f"Executors can't reach an in-process database; set {URL_SETTING}"
            )
        return database

    @property
    def vendor(self) -> str:
        """The database vendor, parsed from the JDBC URL."""
        return self.url.split(":")[1]

    def quote(self, column: str) -> str:
        """Quote and escape a column name for this database's SQL dialect."""
        quote_char = "`" if self.vendor in ("mysql", "mariadb") else '"'
        return quote_char + column.replace(quote_char, quote_char * 2) + quote_char

    def write(self, df: DataFrame, table: str, column_types: str | None = None) -> None:
        """Overwrite a table. ``column_types`` sets SQL types, e.g. ``remark VARCHAR(200)``.

        NaN and infinities, which most databases reject, are stored as null.
        """
        double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
        df = df.withColumns(
            {name: F.when(is_finite(name), F.col(name)) for name in double_cols}
        )
        type_options = {"createTableColumnTypes": column_types} if column_types else {}
        self._writer(df, table).options(**type_options).mode("overwrite").save()

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows to an existing table."""
        nullable_string_cols = [
            f.name
            for f in df.schema
            if f.nullable and f.dataType.typeName() == "string"
        ]
        if self.vendor != "derby" or not nullable_string_cols:
            self._writer(df, table).mode("append").save()
            return
        # Derby rejects the nulls Spark sends for strings, so insert rows without their null columns.
        null_pattern = F.concat_ws(
            ",", *[F.when(F.isnull(name), name) for name in nullable_string_cols]
        )
        for (null_cols,) in df.select(null_pattern).distinct().collect():
            group_df = df.filter(null_pattern == null_cols).drop(*null_cols.split(","))
            self._writer(group_df, table).mode("append").save()

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute SQL statements that return no rows, such as DDL."""
        with closing(self._connect(spark)) as connection:
            for sql in statements:
                with closing(connection.createStatement()) as statement:
                    statement.executeUpdate(sql)

    def has_table(self, spark: SparkSession, table: str) -> bool:
        """Return whether the table exists and can be queried."""
        with closing(self._connect(spark)) as connection:
            try:
                connection.createStatement().executeQuery(
                    f"SELECT 1 FROM {table} WHERE 1 = 0"
                )
            except Py4JJavaError:
                return False
        return True

    def read(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a table, in parallel if ``split_by`` names a numeric partition column."""
        reader = self._reader(spark).option("dbtable", table)
        if split_by is None:
            return reader.load()
        partition_col = self.quote(split_by)
        bounds_query = f"SELECT MIN({partition_col}) AS low, MAX({partition_col}) AS high FROM {table}"
        lower_bound, upper_bound = self.query(spark, bounds_query).first()
        if lower_bound is None:
            return reader.load()
        return reader.options(
            partitionColumn=split_by,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=self.max_connections,
        ).load()

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        """Push a query down to the database and fetch only its result."""
        return self._reader(spark).option("query", sql).load()

    def _connect(self, spark: SparkSession):
        """Open a connection through Spark's JDBC source, which resolves the session's drivers."""
        sql = spark._jvm.org.apache.spark.sql
        properties = spark._jvm.PythonUtils.toScalaMap(dict(self.properties))
        options = sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "none", properties
        )
        return (
            sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(options)
            .apply(-1)
        )

    def _writer(self, df: DataFrame, table: str) -> DataFrameWriter:
        options = {"numPartitions": self.max_connections, "batchsize": self.batch_size}
        writer = df.write.format("jdbc").options(url=self.url, dbtable=table, **options)
        return writer.options(**self.properties)

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        reader = spark.read.format("jdbc").options(
            url=self.url, preferTimestampNTZ=True
        )
        return reader.options(**self.properties)


def truncate_to_widths(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Truncate string columns to the target table's widths, replacing nulls with empty strings."""
    return df.withColumns(
        {
            name: F.substring(null_to_empty(name), 1, width)
            for name, width in widths.items()
        }
    )
