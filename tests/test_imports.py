"""Every module imports in a fresh interpreter without a Spark session."""

from __future__ import annotations

import os
import pkgutil
import subprocess
import sys

import tripmart


def test_all_modules_import_without_a_session():
    names = ["tripmart"] + [m.name for m in pkgutil.walk_packages(tripmart.__path__, "tripmart.")]
    code = "import importlib\n" + "".join(f"importlib.import_module({n!r})\n" for n in names if n != "tripmart.__main__")
    root = os.path.dirname(os.path.dirname(os.path.abspath(tripmart.__file__)))
    done = subprocess.run([sys.executable, "-c", code], cwd=root, capture_output=True, text=True, timeout=120)
    assert done.returncode == 0, done.stderr
    assert len(names) > 15
