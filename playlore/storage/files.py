"""Hadoop file system operations that Spark's readers and writers do not provide."""

from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist and return its fully qualified path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create or replace a small file by renaming a temporary file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    tmp_path = _get_hadoop_fs_class(spark, "Path")(
        hadoop_path.getParent(), f"_draft-{uuid4().hex}"
    )
    stream = fs.create(tmp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename_enum = _get_hadoop_fs_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    uri, conf = fs.getUri(), fs.getConf()
    _get_hadoop_fs_class(spark, "FileContext").getFileContext(uri, conf).rename(
        tmp_path, hadoop_path, options
    )


class ManagedFolder:
    """A new, uniquely named directory. The library only ever deletes these directories."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._file_system, self._target = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._target)

    def remove(self) -> None:
        self._file_system.delete(self._target, True)

    def remove_on_exit(self) -> None:
        self._file_system.deleteOnExit(self._target)


def _get_hadoop_fs_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_hadoop_fs_class(spark, "Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
