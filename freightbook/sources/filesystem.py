"""Read and write small metadata files on the file system that Spark writes its data to."""

import os
import re
from uuid import uuid4

from pyspark.sql import SparkSession

_TEMP_PREFIX = "_draft-"


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A directory at a Hadoop URI. Never overwrites files and deletes only its own temp files."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self, subfolder: str = ".") -> list[str]:
        """Return the sorted names of a subfolder's direct children, or [] if it does not exist."""
        if not self.exists(subfolder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._at(subfolder))
        )

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def read(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: str | bytes = "") -> None:
        """Create a file atomically. If concurrent writers use the same name, only one succeeds."""
        temp_name = f"{_TEMP_PREFIX}{uuid4().hex}"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        try:
            self.rename(temp_name, name)
        finally:
            self._fs.delete(self._at(temp_name), False)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder. Raises ``FileExistsError`` if the target exists."""
        target = self._at(new_name)
        self._fs.mkdirs(target.getParent())
        if name.startswith(_TEMP_PREFIX) and self._link(name, new_name):
            return
        if self._fs.exists(target) or not self._fs.rename(self._at(name), target):
            raise FileExistsError(f"{self.path}/{new_name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme and without percent-encoding."""
        uri = self._fs.makeQualified(self._to_path(self.path)).toUri()
        return f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getPath()}"

    def _link(self, name: str, new_name: str) -> bool:
        """Try to hard-link a file on a local or mounted disk and return whether it was linked.

        A rename there would overwrite a concurrent writer's file, whereas a hard link fails.
        """
        scheme, _, root = self.uri().partition("://")
        if scheme != "file":
            return False
        try:
            os.link(f"{root}/{name}", f"{root}/{new_name}")
        except FileExistsError:
            raise
        except OSError:
            return False
        return True

    def _at(self, name: str):
        return self._to_path(f"{self.path}/{name}")
