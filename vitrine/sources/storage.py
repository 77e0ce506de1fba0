"""Where jobs keep the tables and state they write.

Jobs that publish, checkpoint or stage data write under the shared folder the cluster
names in ``spark.checkpoint.dir``, so every executor sees the same files and a lost
executor loses nothing. A local session without that setting (tests, a laptop) gets a
private temporary folder; a cluster session without it is refused.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions only."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="vitrine-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of job ``name`` under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, dropping its lineage.

    The reliable checkpoint survives executor loss; iterative jobs call it each round
    so plans do not grow with the number of rounds.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (any Hadoop URI)."""
    jvm = spark._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def list_dir_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    jvm = spark._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_text_file(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file (a progress marker) whole, and say whether this call did.

    Markers are write-once: an existing file is left as it is. Of several writers of one
    path, the one that creates the claim file beside it writes the marker.
    """
    jvm = spark._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(target):
        return False
    fs.mkdirs(target.getParent())
    if not fs.createNewFile(jvm.org.apache.hadoop.fs.Path(f"{path}.claim")):
        return False
    staging = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex[:8]}.tmp")
    stream = fs.create(staging, True)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()
    if not fs.rename(staging, target):
        raise OSError(f"could not write {path}")
    return True


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Content of a small text file, or None when it does not exist."""
    jvm = spark._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(target):
        return None
    stream = fs.open(target)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


_MARKER_DIGITS = 8


def append_marker(spark: SparkSession, folder: str, text: str) -> None:
    """Add ``text`` to ``folder`` as its next numbered marker, whole or not at all."""
    taken = [int(n.split(".")[0]) for n in list_dir_names(spark, folder) if n.endswith(".json")]
    number = max(taken, default=-1) + 1
    # Another writer may take the number first; the later marker is the current one.
    while not write_text_file(spark, f"{folder}/{number:0{_MARKER_DIGITS}d}.json", text):
        number += 1


def read_markers(spark: SparkSession, folder: str) -> list[str]:
    """Texts of the markers in ``folder``, oldest first."""
    names = [n for n in list_dir_names(spark, folder) if n.endswith(".json")]
    return [read_text_file(spark, f"{folder}/{name}") for name in sorted(names)]
