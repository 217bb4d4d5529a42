"""Fault injection for simulating a job crash during a table commit."""

from contextlib import AbstractContextManager
from unittest.mock import patch

from orderlake.sinks.files import SharedPath


class Stopped(Exception):
    pass


def crash_on_publish(
    table_name: str, afterwards: bool = False
) -> AbstractContextManager:
    """Raise ``Stopped`` just before a new table version is published, or just after if ``afterwards`` is set."""
    original_add_file = SharedPath.add_file

    def add_file_or_crash(directory: SharedPath, name: str, text: str) -> bool:
        if not str(directory).endswith(f"/{table_name}/versions"):
            return original_add_file(directory, name, text)
        if afterwards:
            original_add_file(directory, name, text)
        raise Stopped(table_name)

    return patch.object(SharedPath, "add_file", add_file_or_crash)
