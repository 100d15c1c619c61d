"""Tables that jobs keep current in a folder their caller names."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from linewise.session import checkpointed

PARTS = 64


def replace_files(spark: SparkSession, target: str, delivered: DataFrame, rows: DataFrame, parts: int = PARTS) -> DataFrame:
    """Replace all that the table at ``target`` holds for the ``delivered`` files by ``rows``; returns the table.

    ``delivered`` lists the files in ``path``, and ``rows`` has what the table keeps
    of them, ``path`` among its columns. A file without rows only loses what it had.
    Other files keep their rows. A missing table is created. Applying a delivery
    again changes nothing.

    The table is partitioned by a hash of ``path`` into ``parts`` folders, which must
    stay the same for a table. Spark's dynamic partition overwrite replaces those
    that hold a delivered file when its job commits. A partition whose last row goes would not be
    overwritten, so every partition written also gets a row without a path, which
    readers leave out.
    """
    part = F.pmod(F.xxhash64("path"), F.lit(parts)).cast("int")
    stored = StructType([*rows.schema, StructField("part", IntegerType())])
    delivered = checkpointed(delivered.select("path").distinct().withColumn("part", part))
    touched = delivered.select("part").distinct()
    new = rows.join(delivered, "path", "left_semi").withColumn("part", part)
    try:
        held = spark.read.schema(stored).parquet(target).where("path IS NOT NULL")
        kept = held.join(F.broadcast(touched), "part", "left_semi").join(delivered, "path", "left_anti")
        new = new.unionByName(kept)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    marks = touched.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema], "part")
    # The old rows are read before their folders are replaced.
    new = checkpointed(new.unionByName(marks))
    writer = new.repartition("part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("part").parquet(target)
    return read_files_table(spark, target, rows.schema)


def read_files_table(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The rows of a table that :func:`replace_files` keeps."""
    return spark.read.schema(schema).parquet(target).where("path IS NOT NULL").select(schema.names)
