"""Schemas of the input tables, readers that enforce them, and table writers.

Every reader takes the folder that holds the ``<name>.parquet`` tables as an argument.
Readers select exactly the declared columns with the declared types, so a source with
extra columns or a wider physical type still yields the same DataFrame shape, and the
projection reaches the Parquet scan (only the named columns are read).
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

_TYPES = {"BIGINT": LongType(), "INT": IntegerType(), "DOUBLE": DoubleType(),
          "STRING": StringType(), "BOOLEAN": BooleanType(), "TIMESTAMP": TimestampType()}


def _schema(ddl: str) -> StructType:
    """A flat schema from 'name TYPE, ...' text (no Spark session needed at import time)."""
    fields = []
    for part in ddl.split(","):
        name, kind = part.split()
        fields.append(StructField(name, _TYPES[kind]))
    return StructType(fields)

LISTINGS_DAILY = _schema(
    "snapshot_id BIGINT, pid STRING, address STRING, baths DOUBLE, beds INT, home_type STRING, "
    "sqft INT, price BIGINT, rent BIGINT, city STRING, state STRING, zip STRING, "
    "postingIsRental BOOLEAN, description STRING, great_schools_rating STRING, date STRING, "
    "ingested_at TIMESTAMP"
)
BUYER_REQUESTS = _schema(
    "request_id BIGINT, submitted_at TIMESTAMP, budget BIGINT, state STRING, city STRING, "
    "beds INT, baths DOUBLE, sqft INT"
)
CHAT_MESSAGES = _schema(
    "request_id BIGINT, sent_at TIMESTAMP, session_id BIGINT, utterance STRING, reply STRING"
)
REPLY_CHUNKS = _schema(
    "request_id BIGINT, chunk_no INT, content STRING, received_at TIMESTAMP"
)
SESSION_TURNS = _schema(
    "session_id BIGINT, turn_no INT, ts TIMESTAMP, utterance STRING, follow_up STRING, "
    "request_id BIGINT"
)
RETURNING_TURNS = _schema(
    "session_id BIGINT, turn_no INT, ts TIMESTAMP, utterance STRING, reply STRING"
)
WITHDRAWALS = _schema("withdrawal_id BIGINT, pid STRING, withdrawn_at TIMESTAMP")

SCHEMAS = {
    "listings_daily": LISTINGS_DAILY,
    "buyer_requests": BUYER_REQUESTS,
    "chat_messages": CHAT_MESSAGES,
    "reply_chunks": REPLY_CHUNKS,
    "session_turns": SESSION_TURNS,
    "returning_turns": RETURNING_TURNS,
    "withdrawals": WITHDRAWALS,
}

# The 15 listing columns the curation keeps, in their published order.
LISTING_COLUMNS = [
    "pid", "address", "baths", "beds", "home_type", "sqft", "price", "rent", "city", "state",
    "zip", "postingIsRental", "description", "great_schools_rating", "date",
]


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``source_dir`` with its declared schema."""
    return conform(spark.read.parquet(table_path(source_dir, name)), SCHEMAS[name])


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _qualified_path(spark: SparkSession, path: str) -> str:
    """The path with its file system, by which two spellings of one place compare equal."""
    hpath, fs = _hadoop_path(spark, path)
    return fs.makeQualified(hpath).toString()


def is_directory(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop_path(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this process created itself in the same run."""
    hpath, fs = _hadoop_path(spark, path)
    fs.delete(hpath, True)


def read_stream(spark: SparkSession, source_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read one of the known tables as a file stream with its declared schema.

    ``source_dir/<name>.parquet`` may be a folder of part files, where files that land later
    are picked up by later micro-batches, or a single file, which is then one micro-batch.
    """
    path = table_path(source_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)


def workspace_dir(spark: SparkSession) -> str:
    """The shared folder where jobs write their tables, state and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``, else the checkpoint folder set on the Spark
    context. Only a local session may have neither; it gets a fresh folder, recorded in the
    session. On a cluster a machine's own temporary folder would not reach the executors, so
    there a missing setting is an error.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        conf = spark.sparkContext.getCheckpointDir()
        if not conf:
            if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            conf = tempfile.mkdtemp(prefix="homesift-")
        spark.conf.set("spark.checkpoint.dir", conf)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(conf, "rdd-checkpoints"))
    return conf.rstrip("/")


def fresh_dir(spark: SparkSession, kind: str) -> str:
    """A new, unused sub-folder of the workspace for one run of a job."""
    return f"{workspace_dir(spark)}/{kind}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in the shared workspace and continue from the written copy.

    Used where a job reads an expensive intermediate (curated listings, parsed replies)
    more than once: it is computed a single time and its lineage is cut, so a lost executor
    re-reads the copy instead of recomputing the whole chain. Later steps read only the
    columns that they use.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "materialized")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ensure_database(spark: SparkSession, catalog: str, schema: str) -> None:
    """Create the database if the catalog lacks it, with its folder in the shared workspace.

    The folder is named after the Spark application that creates the database: a session
    catalog that does not outlive its application (the in-memory one) then never meets
    folders of managed tables left by an earlier application, which Spark refuses to reuse.
    A persistent catalog keeps the folder it recorded first.
    """
    app = spark.sparkContext.applicationId
    location = f"{workspace_dir(spark)}/catalog/{app}/{catalog}/{schema}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{catalog}`.`{schema}` LOCATION '{location}'")


def register_external_table(spark: SparkSession, catalog: str, schema: str, table: str, path: str) -> str:
    """Register a Parquet path as an external table ``catalog.schema.table``; return the name.

    Re-registering the same name at another path re-points the table; only the catalog entry
    is replaced, never the files.
    """
    ensure_database(spark, catalog, schema)
    name = f"`{catalog}`.`{schema}`.`{table}`"
    if spark.catalog.tableExists(f"{catalog}.{schema}.{table}"):
        located = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
        kind = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Type'").collect()
        if located and _qualified_path(spark, located[0][1]) == _qualified_path(spark, path):
            return name
        if not kind or kind[0][1] != "EXTERNAL":
            raise ValueError(f"{catalog}.{schema}.{table} exists and is not an external table")
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    return name


def qualified(catalog: str, schema: str, table: str) -> str:
    return f"`{catalog}`.`{schema}`.`{table}`"


def replace_table(df: DataFrame, catalog: str, schema: str, table: str) -> str:
    """Make ``df`` the contents of the table ``catalog.schema.table``; return its name.

    A rerun replaces rather than appends, so the table never holds a row twice. Every run writes a
    new folder and points the table at it once it is complete. A failed run thus leaves the old
    contents, and DataFrames that were read from the table before stay valid.
    """
    spark = df.sparkSession
    ensure_database(spark, catalog, schema)
    path = fresh_dir(spark, f"tables/{catalog}.{schema}.{table}")
    df.write.parquet(path)
    name = qualified(catalog, schema, table)
    if spark.catalog.tableExists(name) and spark.table(name).schema.simpleString() == df.schema.simpleString():
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path, "parquet", df.schema)
    spark.catalog.refreshTable(name)
    return name


_SHIPPED_TO: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session's executors.

    Jobs that run Python on executors (pandas UDFs, mapInPandas, applyInPandasWithState)
    need ``homesift`` there. Once per application the package is zipped into the shared
    workspace and added with ``addPyFile``; where executors already have it installed, the
    shipped copy is the same code.
    """
    import io
    import os as _os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED_TO:
        return
    package_dir = _os.path.dirname(_os.path.dirname(_os.path.abspath(__file__)))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _dirs, files in _os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = _os.path.join(folder, name)
                    archive.write(full, _os.path.relpath(full, _os.path.dirname(package_dir)))
    target = f"{workspace_dir(spark)}/python/{sc.applicationId}/homesift.zip"
    hpath, fs = _hadoop_path(spark, target)
    stream = fs.create(hpath, True)
    stream.write(bytearray(buffer.getvalue()))
    stream.close()
    sc.addPyFile(target)
    _SHIPPED_TO.add(sc.applicationId)
