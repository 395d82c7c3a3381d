"""Self-contained database backups that can be restored under any name.

A dump has one Parquet directory per table and a manifest, which is written last. The manifest
records each table's schema, row count and checksum, plus the views, routines and constraints.
"""

import json
import re
from dataclasses import asdict
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.parallel import run_concurrently
from tablewright.storage.database import Database
from tablewright.storage.files import Location, SharedPath
from tablewright.storage.integrity import Constraint

MANIFEST = "manifest.json"


class DumpError(ValueError):
    """Raised when a dump is incomplete or does not match its manifest."""


def dump_database(database: Database, location: Location) -> None:
    """Back up a database to an empty directory. Views are saved as DDL, not materialized."""
    dump_dir = SharedPath(database.spark, location)
    if dump_dir.names():
        raise FileExistsError(f"{dump_dir} is not empty")
    details = {name: database.details(name) for name in database.names()}
    tables = [name for name in details if details[name]["type"] != "VIEW"]

    def dump_table(table: str) -> dict:
        df = database.read(table)
        observation = Observation()
        df.observe(observation, *_checksum_aggregates(df)).write.parquet(
            f"{dump_dir}/tables/{table}"
        )
        return {
            "schema": df.schema.jsonValue(),
            "partitioned_by": details[table].get("partition_columns", []),
            "fingerprint": observation.get,
        }

    entries = run_concurrently(
        database.spark, [partial(dump_table, table) for table in tables]
    )
    definitions = {
        f"{name}()": statement for name, statement in database.routines().items()
    }
    for view in details.keys() - tables:
        columns = ", ".join(
            _quote_identifier(column["name"]) for column in details[view]["columns"]
        )
        query = details[view]["view_text"]
        definitions[view] = (
            f"CREATE VIEW {_quote_identifier(view)} ({columns}) AS {query}"
        )
    manifest = {
        "tables": dict(zip(tables, entries)),
        "definitions": {
            name: _strip_database_prefix(sql, database.name)
            for name, sql in definitions.items()
        },
        "constraints": list(map(asdict, database.constraints())),
    }
    (dump_dir / MANIFEST).create(json.dumps(manifest, indent=1, sort_keys=True))


def restore_database(database: Database, location: Location) -> None:
    """Restore a dump into an empty database. It stays empty if the dump is incomplete or corrupt."""
    spark = database.spark
    dump_dir = SharedPath(database.spark, location)
    if database.names() or database.routines():
        raise ValueError(f"{database.name} is not empty")
    if not (dump_dir / MANIFEST).exists():
        raise DumpError(f"{dump_dir} holds no finished dump")
    manifest = json.loads((dump_dir / MANIFEST).read_text())
    if missing_tables := manifest["tables"].keys() - (dump_dir / "tables").names():
        raise DumpError(f"{dump_dir} lacks the tables {sorted(missing_tables)}")

    def restore_table(table: str, entry: dict) -> None:
        schema = StructType.fromJson(entry["schema"])
        df = spark.read.schema(schema).parquet(f"{dump_dir}/tables/{table}")
        partition_columns = entry["partitioned_by"] or None
        df.write.saveAsTable(
            database.qualified(table), "parquet", partitionBy=partition_columns
        )
        restored_df = database.read(table)
        if (
            restored_df.agg(*_checksum_aggregates(restored_df)).first().asDict()
            != entry["fingerprint"]
        ):
            raise DumpError(
                f"the rows of {table} are not those that {dump_dir} recorded"
            )

    try:
        run_concurrently(
            spark,
            [partial(restore_table, *item) for item in manifest["tables"].items()],
        )
        if unresolved := database.declare_in_any_order(manifest["definitions"]):
            raise DumpError(f"{dump_dir} lacks something that {unresolved} need")
    except Exception:
        database.reset()
        raise
    definitions = manifest["definitions"].items()
    database.record(
        routines={
            name.removesuffix("()"): sql
            for name, sql in definitions
            if name.endswith("()")
        },
        constraints=[Constraint(**fields) for fields in manifest["constraints"]],
    )


def _checksum_aggregates(df: DataFrame) -> list[Column]:
    """Build a row count and an order-independent checksum over all rows, including duplicates."""
    hash_inputs = []
    for name, dtype in df.dtypes:
        column = F.col(_quote_identifier(name))
        is_hashable = "map<" not in dtype and "variant" not in dtype
        hash_inputs += [
            column.isNull(),
            column if is_hashable else column.cast("string"),
        ]
    checksum = F.sum(F.xxhash64(*hash_inputs).cast("decimal(20,0)")).cast("string")
    return [F.count("*").alias("rows"), checksum.alias("checksum")]


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _strip_database_prefix(sql: str, database: str) -> str:
    """Remove the database qualifier from identifiers, leaving string literals unchanged."""
    prefix_pattern = rf"(?<![\w.`])(?:spark_catalog\.)?(?:{database}|`{database}`)\."
    literal_pattern = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*\""""
    return re.sub(
        rf"({literal_pattern})|{prefix_pattern}", r"\1", sql, flags=re.IGNORECASE
    )
