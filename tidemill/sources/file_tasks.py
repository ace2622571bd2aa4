"""Executor-side tasks that list, read, write and move files by name; see ``named_files``.

This module is pickled by value and sent with each task, so it must not import from ``tidemill``.
"""

import codecs
import io
import os
import posixpath
import shutil
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs

Batches = Iterator[pa.RecordBatch]

S3_SCHEMES = ("s3", "s3a")
COMPRESSED_EXTENSIONS = (".gz", ".bz2", ".zst")

_STAGING_FOLDER = "_drafts"
_COPY_BUFFER_BYTES = 2**22
_FILES_AT_ONCE = 10_000
_ENTRY_SCHEMA = pa.schema(
    {"file_name": pa.string(), "size_bytes": pa.int64(), "modified_ns": pa.int64()}
)


@dataclass(frozen=True)
class Location:
    """A folder URI and the storage options a task needs to access it."""

    uri: str
    s3_options: Mapping[str, object] = field(default_factory=dict, repr=False)

    def open(self) -> tuple[fs.FileSystem, str]:
        """Return the filesystem and the folder's path within it."""
        scheme, _, path = self.uri.partition("://")
        if scheme in S3_SCHEMES:
            return fs.S3FileSystem(**self.s3_options), unquote(path).rstrip("/")
        return fs.FileSystem.from_uri(self.uri)

    def add(self, name: str, content: bytes | memoryview) -> None:
        """Write a file atomically, unless it already exists."""
        filesystem, folder = self.open()
        target = _join_path(folder, name)
        if not _exists(filesystem, target):
            filesystem.create_dir(f"{folder}/{_STAGING_FOLDER}")
            filesystem.create_dir(posixpath.dirname(target))
            staging_path = _new_staging_path(folder)
            with filesystem.open_output_stream(staging_path) as stream:
                stream.write(content)
            filesystem.move(staging_path, target)


def write_pieces(location: Location, batches: Batches) -> Batches:
    """Stage each chunk of sorted ``(piece, line_text)`` batches and yield the staging paths."""
    filesystem, folder = location.open()
    filesystem.create_dir(f"{folder}/{_STAGING_FOLDER}")
    staging_paths = {}
    for chunk_id, texts in groupby(_iter_chunk_texts(batches), key=itemgetter(0)):
        staging_paths[chunk_id] = _new_staging_path(folder)
        with filesystem.open_output_stream(staging_paths[chunk_id]) as stream:
            for _, text in texts:
                stream.write(text)
    if staging_paths:
        yield pa.record_batch(
            {"piece": list(staging_paths), "draft": list(staging_paths.values())}
        )


def join_pieces(location: Location, batches: Batches) -> Batches:
    """Concatenate the staged chunks in sorted ``(file_name, draft)`` batches into output files."""
    filesystem, folder = location.open()
    num_written = 0
    for name, chunks in groupby(_rows(batches), key=itemgetter("file_name")):
        target = _join_path(folder, name)
        if not _exists(filesystem, target):
            filesystem.create_dir(posixpath.dirname(target))
            _publish(filesystem, folder, [chunk["draft"] for chunk in chunks], target)
            num_written += 1
    yield _file_count_batch(num_written)


def write_parts(location: Location, batches: Batches) -> Batches:
    """Write each chunk of sorted ``(piece, line_text)`` batches to the file named by ``piece``."""
    num_written = 0
    for name, texts in groupby(_iter_chunk_texts(batches), key=itemgetter(0)):
        location.add(name, b"".join(text for _, text in texts))
        num_written += 1
    yield _file_count_batch(num_written)


def swap_folders(
    location: Location, staged: str, retired: str, batches: Batches
) -> Batches:
    """Publish the folders in ``(folder_name)`` batches from the ``staged`` subfolder.

    An existing folder with the same name is first archived in the ``retired`` subfolder.
    """
    filesystem, root = location.open()
    num_swapped = 0
    for row in _rows(batches):
        parents = root, f"{root}/{staged}", f"{root}/{retired}"
        target, source, backup = (
            _join_path(parent, row["folder_name"]) for parent in parents
        )
        # The marker stops a retried task from archiving the folder it has already published.
        backup_marker = f"{staged}/{_STAGING_FOLDER}/cleared/{row['folder_name']}"
        if not _exists(filesystem, f"{root}/{backup_marker}"):
            _move_folder(filesystem, target, backup)
            location.add(backup_marker, b"")
        _move_folder(filesystem, source, target)
        num_swapped += 1
    yield _file_count_batch(num_swapped)


def move_files(origin: Location, destination: Location, batches: Batches) -> Batches:
    """Move the listed files, skipping any that changed since listing or exist in the target."""
    (filesystem, source), (_, target) = origin.open(), destination.open()
    num_moved = 0
    for row in _rows(batches):
        name = row["file_name"]
        is_unchanged = (
            _make_entry(name, filesystem.get_file_info(_join_path(source, name))) == row
        )
        if is_unchanged and not _exists(filesystem, _join_path(target, name)):
            filesystem.create_dir(target)
            filesystem.move(_join_path(source, name), _join_path(target, name))
            num_moved += 1
    yield _file_count_batch(num_moved)


def list_names(location: Location, _: Batches) -> Batches:
    """List a folder's files non-recursively, with metadata if it needs no extra storage calls."""
    entries = _list_entries(*location.open())
    while batch := list(islice(entries, _FILES_AT_ONCE)):
        yield pa.RecordBatch.from_pylist(batch, _ENTRY_SCHEMA)


def describe_files(location: Location, batches: Batches) -> Batches:
    """Fetch metadata for files whose ``size_bytes`` is null, dropping those that do not exist."""
    filesystem, folder = location.open()

    def fill_metadata(row: dict) -> dict:
        name = row["file_name"]
        has_size = row["size_bytes"] is not None
        return (
            row
            if has_size
            else _make_entry(name, filesystem.get_file_info(_join_path(folder, name)))
        )

    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [*map(fill_metadata, batch.to_pylist())], _ENTRY_SCHEMA
        ).drop_null()


def read_splits(location: Location, split_bytes: int, batches: Batches) -> Batches:
    """Read the lines that start within each split in ``(file_name, split_start)`` batches."""
    filesystem, folder = location.open()
    for row in _rows(batches):
        path = _join_path(folder, row["file_name"])
        start = row["split_start"]
        for i, text in enumerate(
            _read_split_lines(filesystem, path, start, split_bytes)
        ):
            lines = (
                text if start or i else text.removeprefix(codecs.BOM_UTF8)
            ).splitlines()
            split_columns = {
                name: pa.repeat(value, len(lines)) for name, value in row.items()
            }
            yield pa.record_batch(
                split_columns | {"line_text": pa.array(lines, pa.binary())}
            )


def _read_split_lines(
    files: fs.FileSystem, path: str, start: int, size: int
) -> Iterator[bytes]:
    if path.endswith(COMPRESSED_EXTENSIONS):
        with io.BufferedReader(files.open_input_stream(path)) as stream:
            while text := stream.read(size) + stream.readline():
                yield text
        return
    with io.BufferedReader(files.open_input_file(path)) as stream:
        if start:
            stream.seek(start - 1)
            stream.readline()
        if (remaining_bytes := start + size - stream.tell()) > 0:
            yield stream.read(remaining_bytes - 1) + stream.readline()


def _list_entries(files: fs.FileSystem, folder: str) -> Iterator[dict]:
    if not isinstance(files, fs.LocalFileSystem):
        entries = files.get_file_info(fs.FileSelector(folder, allow_not_found=True))
        yield from (
            _make_entry(info.base_name, info) for info in entries if info.is_file
        )
    elif os.path.isdir(folder):
        with os.scandir(folder) as entries:
            yield from (
                {"file_name": entry.name} for entry in entries if not entry.is_dir()
            )


def _make_entry(name: str, info: fs.FileInfo) -> dict:
    return {"file_name": name, "size_bytes": info.size, "modified_ns": info.mtime_ns}


def _move_folder(files: fs.FileSystem, source: str, target: str) -> None:
    if not _exists(files, source):
        return
    files.create_dir(posixpath.dirname(target))
    if files.type_name in ("local", "hdfs"):
        files.move(source, target)
    else:
        for info in files.get_file_info(fs.FileSelector(source)):
            files.move(info.path, f"{target}/{info.base_name}")


def _rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _iter_chunk_texts(batches: Batches) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        runs, start = pc.run_end_encode(batch["piece"]), 0
        for chunk_id, end in zip(
            runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True
        ):
            lines = batch["line_text"][start:end].to_numpy(zero_copy_only=False)
            yield chunk_id, ("\n".join(lines) + "\n").encode()
            start = end


def _publish(
    files: fs.FileSystem, folder: str, chunk_paths: Sequence[str], target: str
) -> None:
    if len(chunk_paths) == 1:
        files.move(chunk_paths[0], target)
        return
    merged_path = _new_staging_path(folder)
    with files.open_output_stream(merged_path) as output_stream:
        for chunk_path in chunk_paths:
            with files.open_input_stream(chunk_path) as input_stream:
                shutil.copyfileobj(input_stream, output_stream, _COPY_BUFFER_BYTES)
    files.move(merged_path, target)
    # These chunks belong to this run. Delete them only after publishing, since a retry needs them.
    for chunk_path in chunk_paths:
        files.delete_file(chunk_path)


def _new_staging_path(folder: str) -> str:
    return f"{folder}/{_STAGING_FOLDER}/{uuid.uuid4().hex}"


def _join_path(folder: str, name: str) -> str:
    if {"", ".", ".."} & set(name.split("/")):
        raise ValueError(f"{name!r} is not a file name inside {folder}")
    return f"{folder}/{name}"


def _exists(files: fs.FileSystem, path: str) -> bool:
    return files.get_file_info(path).type != fs.FileType.NotFound


def _file_count_batch(files: int) -> pa.RecordBatch:
    return pa.record_batch({"files": pa.array([files], pa.int64())})
