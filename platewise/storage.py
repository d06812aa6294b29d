"""Files in shared storage, as tasks read and write them."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system and path for a Hadoop address. The two differ only in what they call S3."""
    return fs.FileSystem.from_uri(
        "s3:" + uri.removeprefix("s3a:") if uri.startswith("s3a:") else uri
    )


def read_file(uri: str) -> bytes:
    """The whole content of a file."""
    storage, location = resolve_uri(uri)
    with storage.open_input_stream(location, compression=None) as stream:
        return stream.read()


@contextmanager
def whole_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file under a hidden name and then rename it, so that lost or duplicated tasks never leave half of one."""
    storage, root = resolve_uri(folder_uri)
    draft = f"{root}/.draft-{uuid.uuid4().hex}"
    stream = storage.open_output_stream(draft, compression=None, buffer_size=1 << 16)
    try:
        with stream:
            yield stream
    except BaseException:
        storage.delete_file(draft)
        raise
    storage.move(draft, f"{root}/{name}")
