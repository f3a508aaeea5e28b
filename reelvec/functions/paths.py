"""Path expressions. Paths are compared byte for byte; only the extension test ignores case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File name extensions the extraction job treats as video, compared after lower-casing.
VIDEO_EXTENSIONS = (".mp4", ".avi", ".mov", ".mkv")


def last_segment(path: Column) -> Column:
    """The file name: everything after the last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def is_video_file(path: Column, extensions=VIDEO_EXTENSIONS) -> Column:
    """True when the file name, lower-cased, ends with one of the video extensions."""
    name = F.lower(last_segment(path))
    cond = F.lit(False)
    for ext in extensions:
        cond = cond | name.endswith(ext)
    return cond


def utf8_length(s: Column) -> Column:
    """Length in UTF-8 bytes, the unit the vector store limits paths by."""
    return F.octet_length(s)


def extension(path: Column) -> Column:
    """Lower-cased extension of the file name from its last '.', '' when it has none.

    A name whose only dot is the leading one (a hidden file) has no extension.
    """
    name = last_segment(path)
    ext = F.regexp_extract(name, r"^.+(\.[^.]*)$", 1)
    return F.lower(ext)


def is_hidden_name(path: Column) -> Column:
    """File names starting with '.' or '_', which directory scanners often skip."""
    name = last_segment(path)
    return name.startswith(".") | name.startswith("_")
