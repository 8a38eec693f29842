"""Small file-system calls through Hadoop's FileSystem, so the same code
works on a local folder, HDFS or an object store the cluster can reach."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession


class HadoopFS:
    """Metadata operations (list, exists, markers) on the cluster file system."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def list_names(self, path: str, dirs_only: bool = False) -> list[str]:
        """Child names of a folder, or [] when it does not exist."""
        if not self.exists(path):
            return []
        statuses = self._fs(path).listStatus(self._path(path))
        return sorted(
            s.getPath().getName() for s in statuses if (s.isDirectory() or not dirs_only)
        )

    def write_text(self, path: str, text: str) -> None:
        """Create (or replace) a small marker file."""
        fs = self._fs(path)
        stream = fs.create(self._path(path), True)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()

    def glob(self, pattern: str) -> list[str]:
        """Full names of all files that match."""
        return [s.getPath().toString() for s in self._fs(pattern).globStatus(self._path(pattern))]

    def mover(self, folder: str) -> Callable[[str, str], None]:
        """A function that gives a file a new place, in one step, instead of what lies
        there. Both names are on the file system of ``folder``."""
        jvm, gateway = self._jvm, self._spark.sparkContext._gateway
        kinds = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
        options = gateway.new_array(kinds, 1)
        options[0] = kinds.OVERWRITE
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._fs(folder).getUri(), self._conf)
        fs, new_path = self._fs(folder), jvm.org.apache.hadoop.fs.Path

        def move(source: str, target: str) -> None:
            names = new_path(source), new_path(target)
            # The plain call is far faster on local disks; where it keeps an older file, it says so.
            if not fs.rename(*names):
                context.rename(*names, options)

        return move

    def set_time(self, path: str, milliseconds: int) -> None:
        """Set a file's modification time, in milliseconds since 1970."""
        self._fs(path).setTimes(self._path(path), milliseconds, -1)

    def read_text(self, path: str) -> str:
        fs = self._fs(path)
        stream = fs.open(self._path(path))
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def qualify(self, path: str) -> str:
        """Fully qualified URI of a path (``file:/...`` for local folders)."""
        p = self._path(path)
        return p.getFileSystem(self._conf).makeQualified(p).toString()
