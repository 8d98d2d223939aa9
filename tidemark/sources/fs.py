"""Small file-system helpers over Hadoop's FileSystem API.

Paths may be on any Hadoop-compatible file system (local, HDFS, object
stores), so the helpers go through the JVM's ``FileSystem`` rather than
``os.path``. They only create, list, read and rename; nothing is deleted.
"""

from __future__ import annotations

import tempfile
import uuid
from urllib.parse import urlsplit

from pyspark.sql import SparkSession


class FileSystem:
    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._filesystems: dict[tuple[str, str], object] = {}

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        """The file system of ``path``, looked up once per scheme and authority."""
        parts = urlsplit(path)
        key = (parts.scheme, parts.netloc)
        if key not in self._filesystems:
            self._filesystems[key] = self._path(path).getFileSystem(self._conf)
        return self._filesystems[key]

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def matches(self, pattern: str) -> bool:
        """Whether any path matches a Hadoop glob pattern."""
        return len(self._fs(pattern).globStatus(self._path(pattern)) or ()) > 0

    def rename(self, path: str, new_path: str) -> None:
        if not self._fs(path).rename(self._path(path), self._path(new_path)):
            raise OSError(f"{path} could not be renamed to {new_path}")

    def set_modified(self, folder: str, millis: int) -> None:
        """Set when the files directly under ``folder`` were last modified."""
        fs = self._fs(folder)
        for status in fs.listStatus(self._path(folder)):
            fs.setTimes(status.getPath(), millis, -1)

    def state(self, path: str) -> str:
        """Names, sizes and times of the files at ``path``: the same as long as nobody writes there."""
        found = self._fs(path).listStatus(self._path(path))
        return ",".join(sorted(f"{s.getPath().getName()}:{s.getLen()}:{s.getModificationTime()}" for s in found))

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def list_names(self, path: str) -> list[str]:
        """Names directly under ``path``; empty when it does not exist."""
        if not self.exists(path):
            return []
        found = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(self._fs(path).listStatus(self._path(path)))
        return [p.getName() for p in found]

    def read_text(self, path: str) -> str:
        stream = self._fs(path).open(self._path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_once(self, path: str, text: str) -> bool:
        """Write ``text`` to ``path`` atomically; False if ``path`` already exists.

        The text goes to a hidden temporary name in the same folder first and is
        then renamed, so a reader (or a file stream) never sees a partial file.
        """
        fs = self._fs(path)
        final = self._path(path)
        if fs.exists(final):
            return False
        parent, name = path.rstrip("/").rsplit("/", 1)
        tmp = self._path(f"{parent}/.{name}.{uuid.uuid4().hex}.tmp")
        out = fs.create(tmp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        return bool(fs.rename(tmp, final))


def work_root(spark: SparkSession) -> str:
    """The shared folder for job state: the session's ``spark.checkpoint.dir``.

    A local session that names none gets a temporary folder. On a cluster, tasks and
    later runs would not find such a folder, so a shared one must be named.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
