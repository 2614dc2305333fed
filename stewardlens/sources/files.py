"""Hadoop FileSystem utilities for any storage Spark is configured for: local disk, HDFS or an object store."""

from uuid import uuid4

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Join path segments onto `folder`, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI."""
    fs, hadoop_path = _resolve_hadoop_path(spark, str(path))
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing file rather than a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def get_disk_usage(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return a folder's recursive file count and total size in bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, content: str) -> None:
    """Atomically create a small text file. An existing file is never overwritten."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(content.encode()))
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


class WorkFolder:
    """A uniquely named working folder. This is the only kind of path that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        self._spark = spark
        self.name = f"{purpose}-{uuid4().hex}"
        self.path = join(parent, self.name)

    def remove(self) -> None:
        """Recursively delete the folder."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def hand_over(self, destination: str) -> None:
        """Move this folder's part files into `destination`, preserving the partition layout.

        Spark part file names are unique, so no file is overwritten, and each file appears atomically.
        """
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)

        def move_part_files(folder, target: str) -> None:
            fs.mkdirs(_resolve_hadoop_path(self._spark, target)[1])
            for status in fs.listStatus(folder):
                path = status.getPath()
                if status.isDirectory():
                    move_part_files(path, join(target, path.getName()))
                elif (name := path.getName()).startswith("part-"):
                    if not fs.rename(
                        path, _resolve_hadoop_path(self._spark, join(target, name))[1]
                    ):
                        raise OSError(
                            f"could not move {name} from {self.path} to {target}"
                        )

        move_part_files(hadoop_path, destination)
