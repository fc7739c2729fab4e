"""Small-file I/O and directory listings on any file system that Spark can access."""

import dataclasses
import json
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession

_CONCAT_CAPABILITY = "fs.capability.paths.concat"


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def to_json(value: Any) -> str:
    def to_serializable(obj: Any) -> Any:
        return vars(obj) if dataclasses.is_dataclass(obj) else str(obj)

    return json.dumps(value, default=to_serializable, indent=2, ensure_ascii=False)


class HadoopFileSystem:
    """A wrapper around the Hadoop FileSystem API for operations that the DataFrame API does not provide."""

    def __init__(self, spark: SparkSession) -> None:
        self._gateway = spark.sparkContext._gateway
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._java("org.apache.hadoop.fs.Path")

    def _java(self, class_name: str) -> Any:
        return getattr(self._gateway.jvm, class_name)

    def _resolve(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so that every node resolves it the same way."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def size_of(self, uri: str) -> int:
        """Return a file's size in bytes, given its URI from ``DataFrame.inputFiles``."""
        fs, hadoop_path = self._resolve(unquote(uri))
        return fs.getFileStatus(hadoop_path).getLen()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        fs, hadoop_path = self._resolve(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file atomically."""
        temp_path = f"{path.rpartition('/')[0] or '.'}/.draft-{uuid.uuid4().hex}"
        fs, hadoop_path = self._resolve(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.publish(temp_path, path)

    def publish(self, temp_path: str, path: str) -> None:
        """Rename a fully written file to its final path, overwriting any existing file."""
        option_type = self._java("org.apache.hadoop.fs.Options$Rename")
        options = self._gateway.new_array(option_type, 1)
        options[0] = option_type.OVERWRITE
        fs, hadoop_path = self._resolve(path)
        context = self._java("org.apache.hadoop.fs.FileContext").getFileContext(
            fs.getUri(), self._configuration
        )
        context.rename(
            fs.makeQualified(self._path(temp_path)),
            fs.makeQualified(hadoop_path),
            options,
        )

    def concatenate(self, part_paths: Sequence[str], path: str) -> None:
        """Concatenate part files from one staging directory, in order, and publish them as a single file.

        Uses native concat where supported (such as on HDFS), which copies no data. Otherwise streams the parts.
        """
        temp_path = f"{part_paths[0].rpartition('/')[0]}/joined-{uuid.uuid4().hex}"
        fs, hadoop_path = self._resolve(temp_path)
        sources = [
            source
            for source in map(self._path, part_paths)
            if fs.getFileStatus(source).getLen()
        ]
        use_native_concat = bool(sources) and fs.hasPathCapability(
            hadoop_path, _CONCAT_CAPABILITY
        )
        with closing(fs.create(hadoop_path, False)) as output_stream:
            for source in [] if use_native_concat else sources:
                with closing(fs.open(source)) as input_stream:
                    input_stream.transferTo(output_stream)
        if use_native_concat:
            source_array = self._gateway.new_array(self._path, len(sources))
            source_array[:] = sources
            fs.concat(hadoop_path, source_array)
        self.publish(temp_path, path)

    @contextmanager
    def staging(self, parent_dir: str) -> Iterator[str]:
        """Yield a unique hidden staging path under ``parent_dir``. Only the staging directory is deleted on exit."""
        path = f"{parent_dir}/_staging-{uuid.uuid4().hex}"
        fs, hadoop_path = self._resolve(path)
        try:
            yield path
        finally:
            fs.delete(hadoop_path, True)
