"""Claims: of several runs started at once, one works on a day.

A claim is a file that must not exist yet. Creating it is one step of the file system,
so exactly one run succeeds. The holder rewrites its claim while it works. A run that
breaks off stops doing so, and once its claim is older than the lease another run may
take over by creating the next file in line, again only one of them.

The storage has to refuse to create a file that exists, as HDFS and local disks do, and
its clock has to agree with the runs' to well within a lease.
"""

from __future__ import annotations

import threading
import time

from pyspark.sql import SparkSession

LEASE_SECONDS = 300.0


class Claimed(RuntimeError):
    """Another run holds the claim."""


class Claim:
    """The right to work on ``name``, held while the ``with`` block runs."""

    def __init__(self, spark: SparkSession, folder: str, name: str, lease: float = LEASE_SECONDS):
        self.name, self.lease = name, lease
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path(f"{folder.rstrip('/')}/{name}")
        self._storage = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._number = 0
        self._done = threading.Event()

    def _create(self, name: str, overwrite: bool) -> None:
        path = self._path(self._root, name)
        if not overwrite and self._storage.getScheme() == "file":
            # Spark's own file system looks before it creates, which is two steps.
            open(path.toUri().getPath(), "x").close()
        else:
            self._storage.create(path, overwrite).close()

    def _latest(self) -> tuple[int, bool]:
        """The number of the last claim, 0 if there is none, and whether it still holds."""
        files = {f.getPath().getName(): f.getModificationTime() / 1000
                 for f in self._storage.listStatus(self._root)}
        last = max((int(name) for name in files if name.isdigit()), default=0)
        held = last and f"{last}.done" not in files and time.time() < files[str(last)] + self.lease
        return last, bool(held)

    def __enter__(self) -> Claim:
        self._storage.mkdirs(self._root)
        last, held = self._latest()
        if held:
            raise Claimed(f"{self.name} is claimed by another run")
        try:
            self._create(str(last + 1), overwrite=False)
        except Exception as error:
            if self._latest()[0] > last:
                raise Claimed(f"{self.name} is claimed by another run") from error
            raise
        self._number = last + 1
        threading.Thread(target=self._renew, daemon=True).start()
        return self

    def _renew(self) -> None:
        while not self._done.wait(self.lease / 3):
            self._create(str(self._number), overwrite=True)

    def __exit__(self, kind, error, trace) -> None:
        """Give the claim back, also after a failure, so that the run can be repeated."""
        self._done.set()
        self._create(f"{self._number}.done", overwrite=True)
