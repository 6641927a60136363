"""Folder operations on any file system available through the cluster's Hadoop configuration."""

from pyspark.sql import SparkSession


class Folder:
    """A fully qualified folder path, with operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_type(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._handle = self._fs.makeQualified(hadoop_path)
        self.path: str = self._handle.toString()

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The path as a percent-encoded URI."""
        return self._handle.toUri().toASCIIString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def subfolders(self) -> list["Folder"]:
        """List the immediate subfolders, sorted by name."""
        if not self._fs.exists(self._handle):
            return []
        entries = self._fs.listStatus(self._handle)
        names = sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )
        return [self / name for name in names]

    def create(self) -> None:
        self._fs.mkdirs(self._handle)

    def move_into(self, parent: "Folder") -> None:
        parent.create()
        self._rename(self._handle, parent._child(self.name))

    def put(self, name: str, data: bytes) -> None:
        """Write a small file atomically by renaming a temporary file."""
        temp_path = self._child(f".{name}.unfinished")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(data))
        finally:
            stream.close()
        self._rename(temp_path, self._child(name))

    def get(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def _child(self, name: str):
        return self._path_type(self._handle, name)

    def _rename(self, source, target) -> None:
        if not self._fs.rename(source, target):
            raise OSError(f"Could not move {source} to {target}")
