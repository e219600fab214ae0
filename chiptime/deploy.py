"""Make the package importable by Python workers on every executor.

Only the workbook reader runs Python on executors. On a cluster the package
is normally installed on the executors or passed with ``--py-files``;
``ship_package`` does the same from a running session by zipping the
package into the shared folder and adding it with ``addPyFile``.
"""

from __future__ import annotations

import hashlib
import io
import os
import zipfile
from collections.abc import Sequence

from pyspark.sql import SparkSession

from chiptime.sources.workspace import shared_root

# (application id, archive) pairs: a later session of this process needs the archive again
_SHIPPED: set[tuple[str, str]] = set()


def _zip_packages(dirs: Sequence[str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for pkg in dirs:
            base = os.path.dirname(os.path.abspath(pkg))
            for folder, subdirs, files in os.walk(pkg):
                subdirs[:] = sorted(d for d in subdirs if d != "__pycache__")
                for f in sorted(files):
                    if f.endswith(".py") or f.endswith(".sql"):
                        full = os.path.join(folder, f)
                        info = zipfile.ZipInfo(os.path.relpath(full, base), date_time=(2020, 1, 1, 0, 0, 0))
                        with open(full, "rb") as fh:
                            zf.writestr(info, fh.read())
    return buf.getvalue()


def ship_package(spark: SparkSession, extra_packages: Sequence[str] = ()) -> str | None:
    """Add this package (and any extra package folders) to the executors' path.

    The archive is written to the shared folder and named by its content
    hash, so shipping the same code twice is a no-op. When the shared folder
    is not a local file system path (an object store, HDFS), nothing is
    shipped: such clusters get the package with ``--py-files`` at submit
    time. Returns the archive's path, or None when nothing was shipped.
    """
    pkg = os.path.dirname(os.path.abspath(__file__))
    payload = _zip_packages([pkg, *extra_packages])
    digest = hashlib.sha1(payload).hexdigest()[:12]
    root = shared_root(spark)
    if "://" in root and not root.startswith("file:"):
        return None
    local_root = root[len("file:"):] if root.startswith("file:") else root
    path = os.path.join(local_root, "chiptime-code", f"chiptime-{digest}.zip")
    shipped = (spark.sparkContext.applicationId, path)
    if shipped in _SHIPPED:
        return path
    os.makedirs(os.path.dirname(path), exist_ok=True)
    if not os.path.exists(path):
        with open(path, "wb") as fh:
            fh.write(payload)
    spark.sparkContext.addPyFile(path)
    _SHIPPED.add(shipped)
    return path
