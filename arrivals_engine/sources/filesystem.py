"""File-system access for readers that Spark's built-in formats do not cover.

Uses ``pyarrow.fs`` so that the same code opens local, HDFS and object-store paths on
the driver (listing) and on executors (reading).
"""

from __future__ import annotations

import fnmatch
import posixpath
import uuid

from pyarrow import fs as pafs


def resolve(path: str) -> tuple[pafs.FileSystem, str]:
    """File system and in-system path for a local path or URI."""
    if path.startswith("file:"):
        local = path[len("file:") :]
        while local.startswith("//"):
            local = local[1:]
        return pafs.LocalFileSystem(), local
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def hidden(relative: str) -> bool:
    """True when any part of a relative path starts with a dot."""
    return any(part.startswith(".") for part in relative.split("/"))


def list_matching(root: str, pattern: str) -> list[tuple[str, int]]:
    """Files below ``root`` at any depth whose name matches ``pattern``.

    Returns ``(relative path, size)`` pairs sorted by path. Zero-length files and names
    starting with ``_`` are kept; names starting with ``.`` and anything inside a folder
    whose name starts with ``.`` are skipped. Only metadata is read.
    """
    filesystem, base = resolve(root)
    base = base.rstrip("/") or "/"
    selector = pafs.FileSelector(base, recursive=True, allow_not_found=False)
    found = []
    for info in filesystem.get_file_info(selector):
        if info.type != pafs.FileType.File:
            continue
        relative = posixpath.relpath(info.path, base)
        if hidden(relative):
            continue
        if fnmatch.fnmatchcase(posixpath.basename(relative), pattern):
            found.append((relative, info.size))
    found.sort()
    return found


def join(root: str, relative: str) -> str:
    return root.rstrip("/") + "/" + relative.lstrip("/")


def exists(path: str) -> bool:
    filesystem, inner = resolve(path)
    return filesystem.get_file_info(inner).type != pafs.FileType.NotFound


def has_data_files(path: str) -> bool:
    """True when a table folder holds at least one non-empty, non-hidden data file.

    Walks the folder depth first and stops at the first data file, so on a large table
    it lists a few folders instead of every file.
    """
    filesystem, base = resolve(path)
    if filesystem.get_file_info(base).type != pafs.FileType.Directory:
        return False
    pending = [base]
    while pending:
        folder = pending.pop()
        subfolders = []
        for entry in filesystem.get_file_info(pafs.FileSelector(folder)):
            name = posixpath.basename(entry.path)
            if name.startswith((".", "_")):
                continue
            if entry.type == pafs.FileType.File and entry.size:
                return True
            if entry.type == pafs.FileType.Directory:
                subfolders.append(entry.path)
        pending.extend(sorted(subfolders, reverse=True))
    return False


def child_folders(path: str) -> list[str]:
    """Names of the folders directly inside ``path``; empty when it does not exist."""
    filesystem, base = resolve(path)
    if filesystem.get_file_info(base).type != pafs.FileType.Directory:
        return []
    return sorted(
        posixpath.basename(e.path)
        for e in filesystem.get_file_info(pafs.FileSelector(base))
        if e.type == pafs.FileType.Directory
    )


def write_text(path: str, text: str) -> None:
    """Write a small text file in one step: a hidden temporary file renamed over the
    target, so a reader sees the old or the new content, never a partial one."""
    filesystem, inner = resolve(path)
    folder = posixpath.dirname(inner)
    filesystem.create_dir(folder, recursive=True)
    temporary = posixpath.join(folder, f".{posixpath.basename(inner)}.{uuid.uuid4().hex}.tmp")
    with filesystem.open_output_stream(temporary) as out:
        out.write(text.encode("utf-8"))
    filesystem.move(temporary, inner)


def read_text(path: str) -> str | None:
    filesystem, inner = resolve(path)
    if filesystem.get_file_info(inner).type != pafs.FileType.File:
        return None
    with filesystem.open_input_stream(inner) as stream:
        return stream.read().decode("utf-8")


def remove_own_folder(path: str) -> None:
    """Delete a folder this process created earlier in the same run."""
    filesystem, inner = resolve(path)
    if filesystem.get_file_info(inner).type == pafs.FileType.Directory:
        filesystem.delete_dir(inner)
