"""Data directories containing one ``<table>.parquet`` file or directory per table."""

from pyspark.sql import SparkSession

from tablewright.schemas import is_plain_name
from tablewright.storage.files import SharedPath

SUFFIX = ".parquet"


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}{SUFFIX}"


def table_paths(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Map each table name in a data directory to its fully qualified path."""
    base_dir = SharedPath(spark, data_dir)
    if not base_dir.exists():
        raise FileNotFoundError(f"no data folder at {base_dir}")
    names = [
        name.removesuffix(SUFFIX) for name in base_dir.names() if name.endswith(SUFFIX)
    ]
    return {
        name: table_path(str(base_dir), name) for name in names if is_plain_name(name)
    }
