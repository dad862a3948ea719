"""Readers for the input tables in a data directory, and a workspace for query output."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.operators.rows import repartition_if_small
from wickwork.session import get_checkpoint_dir, generate_unique_name
from wickwork.sources.catalog import Address, register_table
from wickwork.sources.files import Files


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table's Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def get_table_glob(data_dir: str, table_name: str) -> str:
    """Return a glob matching only this table. Streaming sources need one to read a single file."""
    return get_table_path(data_dir, f"{{{table_name}}}")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def read_raw_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table of raw text, repartitioning it if small so parsing uses all cores."""
    return repartition_if_small(read_table(spark, data_dir, table_name))


def register_input_table(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Register an input as an external table, without copying it, and return its catalog name."""
    address = Address(
        generate_unique_name(table_name), get_table_path(data_dir, table_name)
    )
    register_table(spark, address)
    return address.name


def read_sample(spark: SparkSession, data_dir: str, sample_name: str) -> str:
    """Return the body of the named sample message."""
    samples_df = read_table(spark, data_dir, "message_samples")
    sample = samples_df.filter(F.col("sample_name") == sample_name).first()
    if sample is None:
        raise ValueError(f"There is no sample message named {sample_name!r}.")
    return sample["body"]


@dataclass(frozen=True)
class Workspace:
    """The output directory and catalog name prefix for a single job."""

    folder: str
    prefix: str

    @classmethod
    def new(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace under the cluster's shared checkpoint directory."""
        name = generate_unique_name("wickwork")
        return cls(f"{get_checkpoint_dir(spark)}/{name}", name)

    def path(self, name: str) -> str:
        """Return the path of a subdirectory of the workspace."""
        return f"{self.folder}/{name}"

    def address(self, table_name: str) -> Address:
        """Return the address of a table in the workspace."""
        return Address(f"{self.prefix}_{table_name}", self.path(table_name))

    def managed_name(self, spark: SparkSession, table_name: str) -> str:
        """Return a qualified managed table name, creating the workspace database if needed."""
        sql_args = {"folder": Files(spark).qualified(self.path("managed"))}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.prefix} LOCATION :folder", sql_args
        )
        return f"{self.prefix}.{table_name}"
