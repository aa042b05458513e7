"""File operations missing from the DataFrame API, built on the Hadoop FileSystem that Spark uses for a path."""

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._location = self._file_system.makeQualified(hadoop_path)
        self.path: str = self._location.toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children, or an empty list if it does not exist."""
        if not self._file_system.exists(self._location):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._location)
        )

    def holds(self, name: str) -> bool:
        """Return whether a file or folder with this name exists directly under this folder."""
        return self._file_system.exists(self._inside(name))

    def holds_folder(self, name: str) -> bool:
        """Return whether an entry listed by :meth:`names` is a folder."""
        return self._file_system.getFileStatus(self._inside(name)).isDirectory()

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder and its subfolders."""
        return self._file_system.getContentSummary(self._location).getLength()

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._file_system.mkdirs(self._location)

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file to a temporary path, then rename it so readers never see a partial write."""
        temp_path = self._inside(f".{name}.unfinished")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._file_system.rename(temp_path, self._inside(name)):
            raise OSError(f"cannot finish {self.path}/{name}")

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._file_system.open(self._inside(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _inside(self, name: str):
        return self._location.suffix(f"/{name}")


class ManagedFolder(Folder):
    """A folder created and owned by the current run. The library never deletes any other folder."""

    def __init__(self, parent: Folder, name: str):
        super().__init__(parent.spark, f"{parent.path}/{name}")
        if self._file_system.exists(self._location):
            raise FileExistsError(self.path)

    def remove(self) -> None:
        """Delete the folder and its contents recursively."""
        self._file_system.delete(self._location, True)
