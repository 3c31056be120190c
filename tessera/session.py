"""Session settings and the shared storage folder of a job.

Jobs write their tables and keep their stream progress under the shared
folder the cluster names in ``spark.checkpoint.dir``; nothing is written to a
machine-local folder. The setting is read from the running session and never
changed here.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings a job relies on for correct results: time stamps are read and
# shown as written, without a zone shift.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
}

# Settings recommended for the cluster session: runtime re-planning with
# partition coalescing, skew-join splitting, and broadcast only of sides whose
# measured size is small.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Applies the settings that results depend on (UTC session time zone), and
    the recommended runtime settings where the session leaves them unset."""
    for k, v in REQUIRED_CONF.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)
    for k, v in RECOMMENDED_CONF.items():
        if spark.conf.get(k, None) is None:
            spark.conf.set(k, v)
    return spark


def storage_root(spark: SparkSession) -> str:
    """The shared folder for tables and stream state: ``spark.checkpoint.dir``,
    or else the folder given to ``SparkContext.setCheckpointDir``.

    Raises when the session names none, since a job must not fall back to a
    folder that only one machine can see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job output")
    return root.rstrip("/")
