"""SparkSession factory for local mode. On a cluster, use your existing session instead."""

from pyspark.sql import SparkSession


def create_local_session(
    cores: int | str = "*", memory: str = "8g", **spark_conf: str
) -> SparkSession:
    """Get or create a local session, with ``spark_conf`` overriding the default configuration."""
    defaults = {
        "spark.driver.memory": memory,
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Capturing the Python call site of every expression makes wide plans slow to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("stationcast")
    return builder.config(map=defaults | spark_conf).getOrCreate()
