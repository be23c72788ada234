"""Old versions of a target: what no reader needs any more, and its removal."""

from __future__ import annotations

from typing import Iterable, NamedTuple

from flowload.operators.load import LoadError, Target
from flowload.session import file_system, join_path


class Unneeded(NamedTuple):
    """Versions that can go, and the paths of their files and of staged batches that nothing needs."""

    versions: list[int]
    paths: list[str]


def unneeded(target: Target, keep: int = 2, in_use: Iterable[int] = ()) -> Unneeded:
    """What the ``keep`` latest versions and those ``in_use`` do without.

    A version consists of its own files and, after appends, of those before it; files that a staying
    version shares are not listed. Staged batches are listed too, so call this between loads.
    """
    if keep < 1:
        raise LoadError("the current version of a target cannot be removed")
    versions = [v for v in target.versions() if v.kind not in ("note", "removed")]
    staying = {v.version for v in versions[-keep:]} | set(in_use)
    missing = staying - {v.version for v in versions}
    if missing:
        raise LoadError(f"versions {sorted(missing)} are in use but not stored")
    needed = {path for number in staying for path in target.as_of(number).live_paths()}
    gone = [v for v in versions if v.path not in needed]
    system, pattern = file_system(target.spark, join_path(target.root, "staging", "*", "*"))
    staged = [join_path(target.root, "staging", s.getPath().getParent().getName(), s.getPath().getName())
              for s in system.globStatus(pattern) or []]
    own = [v.path for v in target.versions() if v.path and v.path not in needed]
    return Unneeded([v.version for v in gone],
                    [path for path in dict.fromkeys(own + [s for s in staged if s not in needed])
                     if system.exists(file_system(target.spark, path)[1])])


def remove_unneeded(target: Target, keep: int = 2, in_use: Iterable[int] = ()) -> Unneeded:
    """Remove what ``unneeded`` lists, as far as this ``target`` object wrote it, and return that.

    Files of earlier runs stay: whoever runs the retention of the storage can delete the listed paths.
    The versions are taken from the commit log first, so a reader never finds one without its files.
    """
    found = unneeded(target, keep, in_use)
    paths = [path for path in found.paths if target.has_written(path)]
    gone = [v for v in target.versions() if v.version in found.versions and v.path in paths]
    for version in gone:
        target.forget(version)
    for path in paths:
        system, where = file_system(target.spark, path)
        system.delete(where, True)
    return Unneeded([v.version for v in gone], paths)
