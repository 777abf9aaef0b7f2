"""File operations that DataFrame readers and writers lack, for any Hadoop-compatible file system."""

from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._file_system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, name: str) -> bool:
        return self._file_system.exists(self._resolve(name))

    def names_in(self, name: str) -> list[str]:
        """Return the sorted entry names of a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._resolve(name))
        )

    def bytes_in(self, name: str) -> int:
        """Return the total size in bytes of all files under a subfolder."""
        return self._file_system.getContentSummary(self._resolve(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str) -> None:
        """Create a subfolder if it does not exist."""
        self._file_system.mkdirs(self._resolve(name))

    def create_once(self, name: str, file_name: str, text: str) -> bool:
        """Atomically create the subfolder `name` containing one file. Return False if it already exists.

        The file is written to a staging folder, which is then renamed. If two writers race, only one rename
        can put its file at the target path, so reading the file back shows which writer succeeded.
        """
        if self.exists(name):
            return False
        staging_dir = f"{name}.draft-{uuid4().hex}"
        stream = self._file_system.create(
            self._resolve(f"{staging_dir}/{file_name}"), False
        )
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            self.rename(staging_dir, name)
        except (OSError, Py4JJavaError):
            if not self.exists(name):
                raise
            return False
        return self.read_text(f"{name}/{file_name}") == text

    def rename(self, name: str, new_name: str) -> None:
        if not self._file_system.rename(self._resolve(name), self._resolve(new_name)):
            raise OSError(f"cannot rename {name} to {new_name} in {self.path}")

    def remove(self, name: str) -> None:
        self._file_system.delete(self._resolve(name), True)

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
