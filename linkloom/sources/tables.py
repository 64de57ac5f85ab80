"""Schemas, readers and writers for the Parquet tables in a wiki data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

SCHEMAS = {
    "dump_lines": "file string, pos bigint, value string",
    "link_pairs": "src string, dst string",
    "link_changes": (
        "change_id bigint, changed_at timestamp, logged_at timestamp,"
        " op string, src string, dst string"
    ),
    "page_topics": "node string, topic string",
    "stored_ranks": "node string, rank double",
    "rank_lines": "path string, pos bigint, value string",
    "run_files": "path string, content string",
    "cluster_launches": (
        "launch_id bigint, output_path string, strategy string, num_workers int,"
        " worker_type string, master_type string, cloud_region string,"
        " started_at timestamp, stopped_at timestamp"
    ),
    "machine_prices": (
        "machine_type string, cloud_region string, vcpus int,"
        " price_per_hour double, fee_per_vcpu_hour double"
    ),
}

# RDF predicates that identify links and redirects in ``dump_lines``.
WIKI_LINK_PREDICATE = "http://kb.example/ontology/wikiPageWikiLink"
WIKI_REDIRECT_PREDICATE = "http://kb.example/ontology/redirectsTo"


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of ``table_name`` in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema)
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    )
    return spark.range(1).select(*null_columns).limit(0)


def overwrite_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the entire Parquet table at ``path`` with ``df`` and read it back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
