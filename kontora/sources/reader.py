"""Reading the operational source tables with their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontora.sources.schemas import SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """The stored table does not carry the declared column names and types."""


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def _normalise(dt: T.DataType) -> T.DataType:
    # Parquet files written with time-zone-less or zoned timestamps both map to
    # Spark timestamps; treat the two timestamp flavours as one declared type.
    if isinstance(dt, T.TimestampNTZType):
        return T.TimestampType()
    return dt


def verify_schema(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Fail when the stored schema lacks a declared column or stores another type.

    Only the file footers are read (schema discovery), never the rows.
    """
    stored = {f.name: _normalise(f.dataType) for f in spark.read.parquet(path).schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"{field.name}: stored {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))


def read_source(spark: SparkSession, location: str, name: str, verify: bool = False) -> DataFrame:
    """Read one source table by its declared schema.

    With ``verify`` the stored schema is compared with the declared one first.
    The explicit schema keeps the scan from inferring types and lets Catalyst
    prune columns and push filters into the Parquet reader.
    """
    schema = SOURCE_SCHEMAS[name]
    path = table_path(location, name)
    if verify:
        verify_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


class Source:
    """Lazy handles on all source tables found under one location.

    ``tables`` gives tables that were read elsewhere (a database over JDBC, a
    catalog, another format) by name; they take the place of stored ones and are
    cast to the declared columns.
    """

    def __init__(self, spark: SparkSession, location: str | None = None, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.location = location
        self.tables = tables or {}

    def table(self, name: str) -> DataFrame:
        if name in self.tables:
            return self.tables[name].select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                                              for f in SOURCE_SCHEMAS[name].fields])
        if self.location is None:
            raise KeyError(f"source table {name} was not given, and there is no folder to read it from")
        return read_source(self.spark, self.location, name)

    @cached_property
    def ledger(self) -> DataFrame:
        return self.table("account_details")

    @cached_property
    def account(self) -> DataFrame:
        return self.table("bank_account")

    @cached_property
    def extract(self) -> DataFrame:
        return self.table("account_extract")

    @cached_property
    def limit_archive(self) -> DataFrame:
        return self.table("account_limit_archive")

    @cached_property
    def customer(self) -> DataFrame:
        return self.table("bank_customer")

    @cached_property
    def employee(self) -> DataFrame:
        return self.table("bank_employee")

    @cached_property
    def city(self) -> DataFrame:
        return self.table("bank_city")

    @cached_property
    def currency(self) -> DataFrame:
        return self.table("bank_currency")

    @cached_property
    def location_table(self) -> DataFrame:
        return self.table("bank_location")

    @cached_property
    def location_type(self) -> DataFrame:
        return self.table("location_type")
