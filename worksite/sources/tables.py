"""Typed readers for the raw tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from worksite.sources.schemas import RAW_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema (no inference)."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


class RawTables:
    """Lazy access to the raw tables of one folder, one scan per attribute."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def projects(self) -> DataFrame:
        return self.get("projects")

    @cached_property
    def subprojects(self) -> DataFrame:
        return self.get("subprojects")

    @cached_property
    def employees(self) -> DataFrame:
        return self.get("employees")

    @cached_property
    def professions(self) -> DataFrame:
        return self.get("professions")

    @cached_property
    def profession_requirements(self) -> DataFrame:
        return self.get("profession_requirements")

    @cached_property
    def employee_reservations(self) -> DataFrame:
        return self.get("employee_reservations")

    @cached_property
    def absences(self) -> DataFrame:
        return self.get("absences")

    @cached_property
    def machine_models(self) -> DataFrame:
        return self.get("machine_models")

    @cached_property
    def machine_items(self) -> DataFrame:
        return self.get("machine_items")

    @cached_property
    def machine_requirements(self) -> DataFrame:
        return self.get("machine_requirements")

    @cached_property
    def machine_reservations(self) -> DataFrame:
        return self.get("machine_reservations")

    @cached_property
    def machine_outages(self) -> DataFrame:
        return self.get("machine_outages")
