"""Binary files on the cluster's shared storage, written and read inside tasks.

A task writes files of names of its own and returns them.  Only files returned
by tasks that ended well are read later, so a task that was lost and repeated
leaves no duplicate rows.
"""

from __future__ import annotations

import os
import re
import uuid

from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def create(folder: str, suffix: str) -> tuple[str, fs.FileSystem, str]:
    """A new file name in ``folder``: its full path, its file system and its path there."""
    path = os.path.join(folder, uuid.uuid4().hex + suffix)
    system, inner = locate(path)
    system.create_dir(os.path.dirname(inner), recursive=True)
    return path, system, inner
