"""File listing and JSON metadata utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib
import json
import logging
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

_HIDDEN_NAME_PATTERN = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)
_DEFAULT_WAREHOUSE_PATTERN = re.compile(r"file:.*/spark-warehouse/?")


def _get_hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def list_visible_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the names of non-hidden entries directly under ``folder``, if it exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if file_system.exists(hadoop_path):
        names = (
            status.getPath().getName() for status in file_system.listStatus(hadoop_path)
        )
        yield from (name for name in names if not name.startswith(("_", ".")))


class StoredFile(NamedTuple):
    path: str
    size: int
    modified: int

    @property
    def is_hidden(self) -> bool:
        """Whether Spark readers skip this file because it or a parent directory is hidden."""
        return any(
            _HIDDEN_NAME_PATTERN.fullmatch(name) for name in self.path.split("/")
        )


def walk(spark: SparkSession, folder: str) -> Iterator[StoredFile]:
    """Recursively yield all files in name order, with paths relative to ``folder``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)

    def list_recursively(parent, prefix: str) -> Iterator[StoredFile]:
        statuses = {
            status.getPath().getName(): status
            for status in file_system.listStatus(parent)
        }
        for name, status in sorted(statuses.items()):
            if status.isDirectory():
                yield from list_recursively(status.getPath(), f"{prefix}{name}/")
            else:
                yield StoredFile(
                    prefix + name, status.getLen(), status.getModificationTime()
                )

    if file_system.exists(hadoop_path):
        yield from list_recursively(hadoop_path, "")


def fingerprint(listing: Iterable[StoredFile]) -> str:
    """Return a digest that changes when a file is added, removed, renamed or rewritten."""
    digest = hashlib.sha256()
    for stored_file in listing:
        digest.update(json.dumps(stored_file).encode())
    return digest.hexdigest()


def to_uri_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` in the absolute, percent-encoded form used in ``_metadata.file_path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getRawPath()


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Write JSON to a hidden temp file, then rename it so readers never see a partial write."""
    file_system, target = resolve_hadoop_path(spark, path)
    if is_local := file_system.getScheme() == "file":
        # Skip the checksum sidecar file so that a single atomic rename replaces the document.
        file_system = file_system.getRawFileSystem()
    tmp_path = _get_hadoop_class(spark, "fs.Path")(
        target.getParent(), f"_draft-{uuid.uuid4().hex}"
    )
    with closing(file_system.create(tmp_path)) as stream:
        stream.write(json.dumps(document).encode())
    if not (is_local and file_system.rename(tmp_path, target)):
        _rename_with_overwrite(spark, file_system, tmp_path, target)


def _rename_with_overwrite(spark: SparkSession, file_system, source, target) -> None:
    """Rename over an existing target, which a plain rename rejects on HDFS and object stores."""
    rename_enum = _get_hadoop_class(spark, "fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    get_file_context = _get_hadoop_class(spark, "fs.FileContext").getFileContext
    get_file_context(file_system.getUri(), file_system.getConf()).rename(
        source, target, options
    )


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read the JSON document at ``path``, or return None if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def new_shared_folder(spark: SparkSession, purpose: str) -> str:
    """An unused path below ``spark.checkpoint.dir``, where data outlives any executor."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="flowsentry-"))
        root = context.getCheckpointDir()
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def new_output_folder(spark: SparkSession) -> str:
    """Return a unique output path in the session's warehouse directory.

    Falls back to the shared checkpoint directory if no warehouse is configured, because Spark's
    default warehouse is on a single machine's local disk.
    """
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if _DEFAULT_WAREHOUSE_PATTERN.fullmatch(warehouse):
        folder = new_shared_folder(spark, "output")
        log.warning(
            "no warehouse is set, so results go to %s and may expire there", folder
        )
    else:
        folder = f"{warehouse.rstrip('/')}/flowsentry/output-{uuid.uuid4().hex}"
        log.info("results go to %s", folder)
    return folder


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a shared temporary directory for intermediate tables and delete it on exit."""
    folder = new_shared_folder(spark, purpose)
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)
