"""Opening listed files inside tasks, on whatever storage their paths name."""

from __future__ import annotations

from collections.abc import Callable


def file_opener() -> Callable:
    """A function that opens a path as Spark lists it, for random reads.

    Spark lists names as they are, so spaces, ``#`` and letters of any script
    must not be read as parts of an address. ``s3a`` is Hadoop's name for ``s3``.
    The function travels to executors by value.
    """

    def open_file(path: str):
        import re
        from urllib.parse import quote

        from pyarrow import fs

        if re.match(r"(file:)?/", path):
            return fs.LocalFileSystem().open_input_file(re.sub(r"^(file:)?/+", "/", path))
        scheme, _, rest = path.partition("://")
        filesystem, inner = fs.FileSystem.from_uri(f"{re.sub('^s3[an]$', 's3', scheme)}://{quote(rest, safe='/:@')}")
        return filesystem.open_input_file(inner)

    return open_file
