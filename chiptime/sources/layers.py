"""Write and reload the bronze, silver and gold layers.

Layout under a layer root, with the route lower-cased:
``bronze/<route>/<table>``, ``silver/<route>/<table>`` (Parquet) and
``gold/<route>`` (JSON Lines). Writing a route replaces that route's folder
only; other routes' folders are never touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from chiptime.operators.counts import row_counts
from chiptime.settings import route_folder

GOLD_SCHEMA = StructType(
    [
        StructField("bib", StringType()),
        StructField(
            "checkpoints",
            ArrayType(StructType([StructField("checkpointId", StringType()), StructField("checkpointAt", StringType())])),
        ),
    ]
)


def layer_path(root: str, layer: str, route: str, table: str | None = None) -> str:
    """Folder of a route (and optionally one table) in a layer."""
    p = f"{root.rstrip('/')}/{layer}/{route_folder(route)}"
    return f"{p}/{table}" if table else p


# Most of a layer is random ids, which Spark's default codec leaves at their full length.
PARQUET_CODEC = "zstd"


def sink_parquet(df: DataFrame, path: str, sort_within: list[str] | None = None, by: str | None = None) -> None:
    """Replace the folder at ``path`` with ``df`` as Parquet, with a subfolder for each value of ``by``."""
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    writer = out.write.mode("overwrite").option("compression", PARQUET_CODEC)
    (writer.partitionBy(by) if by else writer).parquet(path)


def write_route_tables(tables: dict[str, DataFrame], root: str, layer: str, route: str) -> dict[str, str]:
    """Write each table under ``<root>/<layer>/<route>/<name>``, replacing only those folders."""
    paths = {}
    for name, df in tables.items():
        path = layer_path(root, layer, route, name)
        sink_parquet(df, path)
        paths[name] = path
    return paths


def scan_route_table(spark: SparkSession, root: str, layer: str, route: str, table: str) -> DataFrame:
    """Reload one route's table, reading only that route's folder."""
    return spark.read.parquet(layer_path(root, layer, route, table))


def scan_all_routes(spark: SparkSession, root: str, layer: str, table: str) -> DataFrame:
    """Reload a table of every route with the folder name as ``folder_route``."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{layer}/*/{table}")
    folder = F.regexp_extract(F.col("_metadata.file_path"), rf"/{layer}/([^/]+)/{table}/", 1)
    return df.withColumn("folder_route", folder)


def count_rows(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """(table_name, row_count) of written Parquet tables, read back from storage.

    Parquet counts come from file footers, so this reads no row data.
    """
    return row_counts({name: spark.read.parquet(p) for name, p in paths.items()})


def scan_layer(spark: SparkSession, root: str, layer: str, route: str, tables) -> dict[str, DataFrame]:
    """Reload several tables of one route and layer, reading only that route's folders."""
    return {t: scan_route_table(spark, root, layer, route, t) for t in tables}


def sink_json_lines(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace ``path`` with JSON Lines; one part file only when asked for."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("ignoreNullFields", "true").json(path)


def scan_gold(spark: SparkSession, path: str) -> DataFrame:
    """Read published gold documents back with their declared schema."""
    return spark.read.schema(GOLD_SCHEMA).json(path)
