"""Session helpers: a tuned local session for tests and tools, and the shared work folder.

Jobs that write intermediate tables or streaming checkpoints put them under the
folder named by ``spark.checkpoint.dir``. On a cluster that setting must point at
shared storage; the library never invents a machine-local folder there. Only a
local-mode session without the setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job benefits from: adaptive execution re-plans joins from runtime
# sizes, coalesces small shuffle partitions and splits skewed ones (one customer
# can hold a tenth of all transactions).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = "local[*]", app_name: str = "cardlake",
                  shuffle_partitions: int | None = 8, extra: dict | None = None) -> SparkSession:
    """Return a session configured for this library (used by tests and tools).

    ``master=None`` keeps whatever ``spark-submit`` chose; ``shuffle_partitions=None``
    keeps the cluster's setting.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the
    session runs in local mode, a fresh temporary folder is created and recorded
    in the session; on a cluster an unset value is an error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="cardlake-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work root, unique to this call.

    Nothing is created here: Spark's writers create the folder on whatever file
    system the work root lives on.
    """
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable: set the context's folder from the setting."""
    root = work_root(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root + "/rdd-checkpoints")
    return root
