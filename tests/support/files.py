"""Helpers for inspecting output files without Spark."""

import gzip
from pathlib import Path


def read_exported_lines(folder: str | Path) -> list[str]:
    """Read all lines from a folder's gzip files in filename order."""
    files = sorted(Path(str(folder).removeprefix("file:")).glob("*.gz"))
    return "".join(gzip.decompress(file.read_bytes()).decode() for file in files).split(
        "\n"
    )[:-1]


def snapshot_mtimes(folder: str | Path) -> dict[Path, int]:
    """Map every file under a folder to its modification time in nanoseconds."""
    return {
        file: file.stat().st_mtime_ns
        for file in Path(folder).rglob("*")
        if file.is_file()
    }
