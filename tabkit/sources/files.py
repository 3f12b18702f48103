"""Small-file I/O and directory replacement through the same Hadoop file systems Spark uses."""

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def decode_file_name() -> Column:
    """Decode a row's source file name. Spark URI-encodes it but leaves plus signs literal."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )


class FileSystemClient:
    """File operations that the DataFrame API lacks. None of them deletes anything."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def glob(self, pattern: str) -> list[str]:
        fs, hadoop_path = self._resolve(pattern)
        return [
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
        ]

    def read(self, path: str) -> bytes:
        fs, hadoop_path = self._resolve(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes())

    def make_folder(self, path: str) -> str:
        """Create a directory and return its fully qualified URI, usable from any node."""
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)
        return fs.makeQualified(hadoop_path).toUri().toString()

    def touch(self, path: str) -> None:
        """Create an empty file."""
        fs, hadoop_path = self._resolve(path)
        fs.create(hadoop_path).close()

    def write(self, path: str, content: bytes | Iterable[bytes]) -> None:
        """Write a file atomically: readers see the old or new content, never a partial write."""
        fs, hadoop_path = self._resolve(path)
        temp_path = self._hadoop.Path(
            hadoop_path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        with closing(fs.create(temp_path)) as stream:
            for chunk in [content] if isinstance(content, bytes) else content:
                stream.write(chunk)
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(fs.getUri(), self._settings)
        context.rename(temp_path, hadoop_path, options)

    @contextmanager
    def replacing(self, path: str) -> Iterator[str]:
        """Yield an unused path for writing a directory whose final location is `path`.

        An existing directory stays readable until the new one is complete, and is then archived
        in the sibling `_replaced` directory.
        """
        if not self.exists(path):
            yield path
            return
        parent, name = posixpath.split(path)
        version = f"{name}-{uuid.uuid4().hex}"
        staging_dir = f"{parent}/_drafts/{version}"
        yield staging_dir
        self.move(path, f"{parent}/_replaced/{version}")
        self.move(staging_dir, path)

    def move(self, source: str, target: str) -> None:
        """Move a file or directory to `target`, which must not already exist."""
        fs, hadoop_path = self._resolve(target)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._hadoop.Path(source), hadoop_path):
            raise OSError(f"could not move {source} to {target}")

    def _resolve(self, path: str):
        hadoop_path = self._hadoop.Path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path
