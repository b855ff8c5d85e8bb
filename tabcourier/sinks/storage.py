"""File-system access from executors and the driver through pyarrow, for any URI Spark writes.

Spark names its output files itself; exact object names are made by moving or
concatenating the written part files.  Moves and concatenations run inside
Spark tasks, so they spread over the cluster and survive executor loss by task
retry (a retried move finds its source gone and its target in place).
"""

from __future__ import annotations

import posixpath
import uuid


def filesystem(uri: str):
    """(pyarrow FileSystem, path) for a local path or a URI such as hdfs://, s3a:// or gs://."""
    from pyarrow import fs

    if uri.startswith("file:"):
        path = uri[len("file:") :]
        while path.startswith("//"):
            path = path[1:]
        return fs.LocalFileSystem(), path
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    scheme, rest = uri.split("://", 1)
    if scheme in ("s3a", "s3n"):
        uri = "s3://" + rest
    return fs.FileSystem.from_uri(uri)


def ensure_parent(fsys, path: str) -> None:
    parent = posixpath.dirname(path)
    if parent:
        fsys.create_dir(parent, recursive=True)


def exists(uri: str) -> bool:
    from pyarrow import fs

    fsys, path = filesystem(uri)
    return fsys.get_file_info(path).type != fs.FileType.NotFound


def move_file(source: str, target: str) -> int:
    """Move one file to ``target``, replacing what is there; returns its byte count."""
    from pyarrow import fs

    tfs, tpath = filesystem(target)
    ensure_parent(tfs, tpath)
    sfs, spath = filesystem(source)
    info = sfs.get_file_info(spath)
    if info.type == fs.FileType.NotFound:
        # A retried task already moved it.
        return tfs.get_file_info(tpath).size
    if tfs.get_file_info(tpath).type != fs.FileType.NotFound:
        tfs.delete_file(tpath)
    if type(sfs) is type(tfs):
        sfs.move(spath, tpath)
    else:
        fs.copy_files(spath, tpath, source_filesystem=sfs, destination_filesystem=tfs)
        sfs.delete_file(spath)
    return info.size


def join_files(sources: list[str], target: str, draft: str, n_bytes: int, chunk: int = 8 << 20) -> int:
    """Place the bytes of ``sources``, in order, at ``target``; returns their count, which must be ``n_bytes``.

    They are first joined in ``draft``, a file in the staging folder, which then
    takes the target's name.  The sources stay, so that a retried task finds
    them; the caller removes the staging folder.
    """
    if target in sources:
        raise ValueError(f"{target} is both a part and the file to join")
    tfs, tpath = filesystem(target)
    ensure_parent(tfs, tpath)
    total = 0
    _, dpath = filesystem(f"{draft}-{uuid.uuid4().hex}")
    with tfs.open_output_stream(dpath, compression=None) as out:
        for src in sources:
            sfs, spath = filesystem(src)
            with sfs.open_input_stream(spath, compression=None) as inp:
                while True:
                    buf = inp.read(chunk)
                    if not buf:
                        break
                    out.write(buf)
                    total += len(buf)
    if total != n_bytes:
        raise OSError(f"{target}: joined {total} bytes of {n_bytes}")
    tfs.move(dpath, tpath)
    return total


def write_bytes(target: str, data: bytes) -> None:
    tfs, tpath = filesystem(target)
    ensure_parent(tfs, tpath)
    with tfs.open_output_stream(tpath, compression=None) as out:
        out.write(data)


def read_bytes(uri: str) -> bytes:
    sfs, spath = filesystem(uri)
    with sfs.open_input_stream(spath, compression=None) as inp:
        return inp.read()


def remove_tree(uri: str) -> None:
    """Remove a folder this run created (staging areas only)."""
    from pyarrow import fs

    sfs, spath = filesystem(uri)
    if sfs.get_file_info(spath).type == fs.FileType.Directory:
        sfs.delete_dir(spath)


def rename_file(source: str, target: str) -> None:
    """Atomic rename on file systems that offer it (local, HDFS); used for pointer files."""
    sfs, spath = filesystem(source)
    _, tpath = filesystem(target)
    sfs.move(spath, tpath)
