"""Directory and marker file operations on any file system that Spark can access."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A fully qualified URI, so that the driver and executors resolve it to the same path."""

    spark: SparkSession
    uri: str

    @classmethod
    def of(cls, spark: SparkSession, path: object) -> Location:
        """Resolve `path` against the session's default file system."""
        file_system, resolved = cls(spark, str(path)).hadoop()
        return cls(spark, file_system.makeQualified(resolved).toString().rstrip("/"))

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    def __str__(self) -> str:
        return self.uri

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.uri.rpartition("/")[0])

    def exists(self) -> bool:
        file_system, path = self.hadoop()
        return file_system.exists(path)

    def glob(self, pattern: str) -> list[Location]:
        """List paths matching `pattern` under this directory. Meant for markers, not data files."""
        file_system, path = (self / pattern).hadoop()
        statuses = file_system.globStatus(path) or []
        return [
            Location(self.spark, status.getPath().toString()) for status in statuses
        ]

    def holds(self, pattern: str) -> bool:
        """Return whether any path under this directory matches `pattern`."""
        file_system, path = (self / pattern).hadoop()
        return bool(file_system.globStatus(path))

    def touch(self) -> None:
        """Create an empty marker file at this location."""
        file_system, path = self.hadoop()
        file_system.create(path).close()

    def move_to(self, target: Location) -> None:
        """Rename this path to `target`, which must not exist yet."""
        file_system, path = self.hadoop()
        file_system.mkdirs(target.parent.hadoop()[1])
        if target.exists() or not file_system.rename(path, target.hadoop()[1]):
            raise OSError(f"Cannot move {self} to {target}")

    def move_each(self, pattern: str, target: Location, backup_dir: Location) -> int:
        """Move matches of `pattern` to the same relative path under `target` and return the count.

        An existing destination is first moved to the same relative path under `backup_dir`.
        """
        file_system, path = (self / pattern).hadoop()
        as_path = self.spark._jvm.org.apache.hadoop.fs.Path

        def move(source, destination) -> None:
            file_system.mkdirs(destination.getParent())
            if not file_system.rename(source, destination):
                raise OSError(f"Cannot move {source} to {destination}")

        matches = [status.getPath() for status in file_system.globStatus(path) or []]
        for source in matches:
            name = "/".join(source.toString().split("/")[-len(pattern.split("/")) :])
            target_path = as_path((target / name).uri)
            if file_system.exists(target_path):
                move(target_path, as_path((backup_dir / name).uri))
            move(source, target_path)
        return len(matches)

    def discard(self) -> None:
        """Delete a temporary file or directory. Only the code that just created it may do so."""
        file_system, path = self.hadoop()
        file_system.delete(path, True)

    def hadoop(self):
        """Return the Hadoop `FileSystem` and `Path` for this location."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
