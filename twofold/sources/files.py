"""Small file operations on any file system that Spark can read. None of them deletes data."""

import json
import posixpath
import uuid
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession

_BYTES_PER_CALL = 32 << 20


class Files:
    """Wrapper around a session's Hadoop FileSystem API that accepts plain path strings."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._hadoop_path = self._java_class("org.apache.hadoop.fs.Path")
        self._hadoop_conf = spark._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        file_system, hadoop_path = self._locate(path)
        return file_system.exists(hadoop_path)

    def size(self, path: str) -> int:
        file_system, hadoop_path = self._locate(path)
        return file_system.getFileStatus(hadoop_path).getLen()

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI, which resolves to the same location in every process."""
        return self._address(path).toString()

    def mounted_path(self, path: str) -> str | None:
        """Return the local file system path, or None if the URI scheme is not ``file``."""
        uri = self._address(path)
        return uri.getPath() if uri.getScheme() == "file" else None

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist.

        The listing is fetched from the JVM as a single string to avoid a Py4J call per entry, since a
        streaming table gains a directory with every micro-batch.
        """
        file_system, hadoop_path = self._locate(directory)
        if not file_system.exists(hadoop_path):
            return []
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(
            file_system.listStatus(hadoop_path)
        )
        listing = (
            self._java_class("scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(posixpath.basename(path) for path in listing.split("\0") if path)

    def make_folder(self, directory: str) -> None:
        file_system, hadoop_path = self._locate(directory)
        file_system.mkdirs(hadoop_path)

    def rename(self, source: str, target: str) -> None:
        """Move a file or directory. The target must not already exist."""
        file_system, source_path = self._locate(source)
        if self.exists(target) or not file_system.rename(
            source_path, self._hadoop_path(target)
        ):
            raise OSError(f"cannot rename {source} to {target}")

    def write_json(self, path: str, value: Any) -> None:
        """Write a new JSON file via a hidden temporary file, so readers never see a partial write."""
        temp_path = posixpath.join(
            posixpath.dirname(path), f"_pending-{uuid.uuid4().hex}"
        )
        self.write_bytes(temp_path, json.dumps(value).encode())
        self.rename(temp_path, path)

    def read_json(self, path: str) -> Any:
        return json.loads(self.read_bytes(path))

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        file_system, hadoop_path = self._locate(path)
        with closing(file_system.create(hadoop_path, False)) as stream:
            for offset in range(0, len(content), _BYTES_PER_CALL):
                stream.write(content[offset : offset + _BYTES_PER_CALL])

    def read_bytes(self, path: str, max_bytes: int = _BYTES_PER_CALL) -> bytes:
        """Read an entire file, raising ``ValueError`` if it is larger than ``max_bytes``."""
        file_system, hadoop_path = self._locate(path)
        size = file_system.getFileStatus(hadoop_path).getLen()
        if size > max_bytes:
            raise ValueError(
                f"{path} has {size:,} bytes, more than the {max_bytes:,} that may be loaded"
            )
        with closing(file_system.open(hadoop_path)) as stream:
            return b"".join(
                stream.readNBytes(_BYTES_PER_CALL)
                for _ in range(0, size, _BYTES_PER_CALL)
            )

    def _address(self, path: str) -> Any:
        file_system, hadoop_path = self._locate(path)
        return file_system.makeQualified(hadoop_path).toUri()

    def _java_class(self, name: str) -> Any:
        return getattr(self._jvm, name)

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._hadoop_path(path)
        return hadoop_path.getFileSystem(self._hadoop_conf), hadoop_path
