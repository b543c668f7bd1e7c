"""Atomically publish a new version of a set of outputs, without deleting any data.

A new version is staged in ``_drafts``, so a failed run leaves the previous version intact and a run
can read the outputs it replaces. A single rename of the manifest to ``_pending`` commits it. The
staged directories are then moved into place; until then, ``locate`` returns their staging paths.
The next run completes any interrupted moves. The previous version is archived in ``_superseded``,
subject to the directory's retention policy.

Requires atomic directory renames, as provided by HDFS and hierarchical object stores.
"""

import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from functools import partial
from json import dumps, loads

from pyspark.sql import SparkSession

from lotwatch.session import resolve_hadoop_path, path_exists, run_concurrently


def publish(
    spark: SparkSession,
    output: str,
    writers: Mapping[str, Callable[[str], None]],
    parts: Collection[str] = ("",),
) -> None:
    """Run the writers concurrently and publish each one's directory under its name.

    If ``parts`` is given, only those subdirectories of an output are replaced. Any that the writer
    does not create are removed from the output.
    """
    with new_edition(spark, output, writers, parts) as staging_dir:
        jobs = [
            partial(write, f"{staging_dir}/{name}") for name, write in writers.items()
        ]
        run_concurrently(spark, jobs)


@contextmanager
def new_edition(
    spark: SparkSession,
    output: str,
    names: Collection[str],
    parts: Collection[str] = ("",),
) -> Iterator[str]:
    """Yield a staging directory for the named outputs and commit them if the block succeeds."""
    for name in names:
        if not name.isidentifier():
            raise ValueError(f"not a table name: {name!r}")
    version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_dir = f"{output}/_drafts/{version}"
    yield staging_dir
    # Recover an interrupted commit only now, as the writers may have been reading its staged files.
    _commit_staged_outputs(spark, output)

    targets = {
        name: parts if path_exists(spark, f"{output}/{name}") else [""]
        for name in names
    }
    paths = [
        f"{name}/{part}".rstrip("/")
        for name, subdirs in targets.items()
        for part in subdirs
    ]
    staged = {path: path_exists(spark, f"{staging_dir}/{path}") for path in paths}
    fs, manifest_path = resolve_hadoop_path(spark, f"{staging_dir}/_pending")
    with closing(fs.create(manifest_path)) as stream:
        stream.write(dumps({"edition": version, "drafted": staged}).encode())
    _move(spark, f"{staging_dir}/_pending", f"{output}/_pending")
    _commit_staged_outputs(spark, output)


def split_staged_output(spark: SparkSession, drafts: str, part: str, name: str) -> None:
    """Move the staged subdirectory ``part``, if it exists, to its own staged output ``name``."""
    _move(spark, f"{drafts}/{part}", f"{drafts}/{name}")


def locate(spark: SparkSession, output: str, name: str) -> str:
    """Return the path of an output's current version, even after an interrupted commit."""
    if manifest := _pending(spark, output):
        staged_path = f"{output}/_drafts/{manifest['edition']}/{name}"
        if name in manifest["drafted"] and path_exists(spark, staged_path):
            return staged_path
    return f"{output}/{name}"


def _pending(spark: SparkSession, output: str) -> dict | None:
    fs, manifest_path = resolve_hadoop_path(spark, f"{output}/_pending")
    if not fs.exists(manifest_path):
        return None
    with closing(fs.open(manifest_path)) as stream:
        return loads(stream.readAllBytes())


def _commit_staged_outputs(spark: SparkSession, output: str) -> None:
    """Move staged outputs into place. Idempotent: a missing staged path was already moved."""
    if not (manifest := _pending(spark, output)):
        return
    staging_dir, archive_dir = (
        f"{output}/{n}/{manifest['edition']}" for n in ("_drafts", "_superseded")
    )
    for path, is_staged in manifest["drafted"].items():
        if not is_staged or path_exists(spark, f"{staging_dir}/{path}"):
            _move(spark, f"{output}/{path}", f"{archive_dir}/{path}")
            _move(spark, f"{staging_dir}/{path}", f"{output}/{path}")
    _move(spark, f"{output}/_pending", f"{staging_dir}/_published")


def _move(spark: SparkSession, source: str, target: str) -> None:
    (fs, src_path), (_, dst_path) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    if not fs.exists(src_path):
        return
    if not (fs.mkdirs(dst_path.getParent()) and fs.rename(src_path, dst_path)):
        raise OSError(f"could not move {source} to {target}")
