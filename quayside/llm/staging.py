"""Intermediate tables of one job, in the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts lineage: when an executor is lost, its tasks read the table again
instead of repeating everything that led to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.session import new_work_dir


class Staging:
    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = new_work_dir(spark, purpose)
        self.written: dict[str, str] = {}

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a Parquet table of this job and return it as read back."""
        path = f"{self.root}/{name}"
        df.write.option("compression", "zstd").parquet(path)
        self.written[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that this object wrote and that no later step reads."""
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self.written.pop(name))
            path.getFileSystem(conf).delete(path, True)
