"""Default parameters of the recommenders and session helpers."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Defaults of the neighbourhood recommender: minimum number of co-rated
# products for an edge, neighbours kept per user, list length, and the
# neighbourhood sizes of the holdout error curve.
MIN_COMMON = 10
NEIGHBORS = 200
TOP_N = 5
SWEEP_KS = tuple(range(10, 210, 10))

# The train part holds the pairs whose md5 of 'user_id:product_id' starts
# with eight hex digits below this bound (about 70 percent).
TRAIN_MD5_BOUND = "b3333333"

# Defaults of the zero-filled alternating least squares model: rank,
# regularisation, number of alternations and the penalty on rated cells
# used when picking a recommendation; a cell counts as rated from 0.5.
ALS_RANK = 15
ALS_REG = 0.001
ALS_ITERATIONS = 10
ALS_PENALTY = 5.0
RATED_THRESHOLD = 0.5

# Initial product factors: element f of product p is
# ((7 * p + 13 * f) mod 101) / 101.
INIT_ID_MULT = 7
INIT_F_MULT = 13
INIT_MOD = 101


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, as the session names it.

    It comes from ``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``
    and must be reachable by every executor.  Where neither is set, a session
    on a local master gets a temporary folder, since driver and tasks are one
    process there; on a cluster this is an error.
    """
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf is None:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                "no checkpoint folder: set spark.checkpoint.dir (or call "
                "SparkContext.setCheckpointDir) to a folder shared by all executors"
            )
        conf = tempfile.mkdtemp(prefix="raterlink-ckpt-")
    spark.sparkContext.setCheckpointDir(conf)
    return spark.sparkContext.getCheckpointDir() or conf


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder for a job's own outputs."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "step") -> DataFrame:
    """Write ``df`` as a parquet table under the checkpoint folder and read it back.

    This cuts the lineage of iterative jobs like ``checkpoint`` does, but the
    re-read table carries neither the old plan nor its inferred constraints,
    which otherwise compound from one iteration to the next, and Spark sees
    its real size when planning joins.  The write is atomic per job, so a lost
    executor only re-runs its tasks.  ``discard`` removes the table again.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    table._scratch_path = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove tables that ``materialize`` wrote, once nothing reads them any more."""
    for table in tables:
        path = table.__dict__.pop("_scratch_path", None)
        if path:
            spark = table.sparkSession
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
