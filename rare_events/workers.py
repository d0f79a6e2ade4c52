"""Make the package importable by the Python workers of a session.

Pandas UDFs, ``mapInPandas`` and ``applyInPandas`` functions of this package
are pickled by reference, so every executor's Python worker must be able to
import ``rare_events``.  The package is zipped once per Spark context and
shipped with ``addPyFile``, which distributes it through Spark itself.
"""

from __future__ import annotations

import os
import tempfile
import threading
import zipfile

_SHIPPED: set[str] = set()
_LOCK = threading.Lock()


def _zip_package() -> str:
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="rare-events-pkg-")
    target = os.path.join(folder, "rare_events.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(root):
            if "__pycache__" in base:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.join("rare_events", os.path.relpath(full, root)))
    return target


def ship_package(spark) -> None:
    """Ship the package to the workers of ``spark`` (once per context)."""
    sc = spark.sparkContext
    app = sc.applicationId
    with _LOCK:
        if app in _SHIPPED:
            return
        sc.addPyFile(_zip_package())
        _SHIPPED.add(app)
