"""I/O helpers for small files (parameters, metrics and markers) on any Hadoop-compatible file system."""

import hashlib
import json
import uuid
from dataclasses import asdict
from typing import Self

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def total_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the names, sizes and modification times of all files under a path. The path need not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    digest = 0
    listing = fs.listFiles(hadoop_path, True) if fs.exists(hadoop_path) else None
    while listing and listing.hasNext():
        status = listing.next()
        metadata = (
            f"{status.getPath()} {status.getLen()} {status.getModificationTime()}"
        )
        digest ^= int.from_bytes(hashlib.sha256(metadata.encode()).digest())
    return f"{digest:064x}"


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: dict | list) -> None:
    write_bytes(spark, path, json.dumps(document, ensure_ascii=False).encode() + b"\n")


def read_json(spark: SparkSession, path: str) -> dict | list:
    return json.loads(read_bytes(spark, path))


def publish_json(spark: SparkSession, path: str, document: dict | list) -> None:
    """Atomically create a JSON file by renaming a temporary file. Fails if `path` already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_json(spark, temp_path, document)
    if fs.exists(hadoop_path) or not fs.rename(
        resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} was published by another writer.")


class JsonSerializable:
    """Mixin that saves and loads a dataclass of fitted parameters as JSON, for reuse on new data."""

    def save(self, spark: SparkSession, path: str) -> None:
        write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(**read_json(spark, path))
