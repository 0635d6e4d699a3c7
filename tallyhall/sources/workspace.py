"""Input and output locations of a job, and the rules it runs with."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhall.rules import DEFAULT_RULES, Rules
from tallyhall.schemas import TableSpec
from tallyhall.scratch import new_scratch_path
from tallyhall.sources import folders
from tallyhall.sources.tables import Table


def get_input_path(input_dir: str, spec: TableSpec) -> str:
    """Return the path of an input table: a Parquet file or directory named ``<table>.parquet``."""
    return f"{input_dir}/{spec.name}.parquet"


def get_input_table(spark: SparkSession, input_dir: str, spec: TableSpec) -> Table:
    """Return the job-managed table in ``input_dir`` if it exists, falling back to the plain Parquet input."""
    managed_table = Table(spark, f"{input_dir}/{spec.name}", spec)
    if managed_table.exists:
        return managed_table
    return Table(
        spark,
        managed_table.path,
        spec,
        spark.read.schema(spec.schema).parquet(get_input_path(input_dir, spec)),
    )


def read_input(spark: SparkSession, input_dir: str, spec: TableSpec) -> DataFrame:
    """Read the current rows of an input table with its declared schema."""
    return get_input_table(spark, input_dir, spec).read()


@dataclass(frozen=True)
class Workspace:
    """A read-only input directory and an output directory for job-managed tables."""

    spark: SparkSession
    input_dir: str
    output_dir: str
    rules: Rules = DEFAULT_RULES

    @classmethod
    def one_off(
        cls, spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
    ) -> "Workspace":
        """Create a workspace that writes to a new path in the cluster's shared scratch directory."""
        return cls(spark, input_dir, new_scratch_path(spark, "job"), rules)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read an input table."""
        return read_input(self.spark, self.input_dir, spec)

    def output_path(self, spec: TableSpec) -> str:
        """Return the directory of an output table."""
        return f"{self.output_dir}/{spec.name}"

    def table(self, spec: TableSpec) -> Table:
        """Return an output table, which is empty until its first write."""
        return Table(self.spark, self.output_path(spec), spec)

    def continued_table(self, spec: TableSpec) -> Table:
        """Return an output table seeded from the input table of the same name, if one exists."""
        parquet_exists = folders.exists(
            self.spark, get_input_path(self.input_dir, spec)
        )
        input_exists = (
            parquet_exists
            or Table(self.spark, f"{self.input_dir}/{spec.name}", spec).exists
        )
        return Table(
            self.spark,
            self.output_path(spec),
            spec,
            self.read(spec) if input_exists else None,
        )
