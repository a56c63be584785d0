"""Where jobs keep their files and tables.

Jobs write staged files and warehouse tables under a shared root: the folder
the cluster names in ``spark.checkpoint.dir`` (or the session's checkpoint
directory), else the session's warehouse folder. Each run takes a fresh, uniquely named sub-folder and catalog
namespace, so concurrent runs never collide and a leftover folder never makes
a write fail. Nothing here is ever deleted: returned DataFrames are lazy and
read these folders later.
"""

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output.

    The session's checkpoint folder (``spark.checkpoint.dir``) when set; else
    the session's warehouse folder, which a cluster keeps on shared storage.
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to storage every executor can reach"
        )
    return root.rstrip("/")


def quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class Workspace:
    """A fresh folder and catalog namespace for one run of a job."""

    def __init__(self, spark: SparkSession, label: str = "run", root: str | None = None):
        self.spark = spark
        self.token = uuid.uuid4().hex[:12]
        self.root = f"{(root or shared_root(spark)).rstrip('/')}/quayside/{label}-{self.token}"
        self.namespace = f"{label}_{self.token}".lower()

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def table(self, name: str) -> str:
        """Qualified, quoted name of a table in this run's namespace."""
        return f"{quote_ident(self.namespace)}.{quote_ident(name)}"

    def ensure_namespace(self) -> str:
        """Create the namespace, located in this run's folder, if it is missing."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_ident(self.namespace)} "
            f"LOCATION '{self.path('warehouse')}'"
        )
        return self.namespace
