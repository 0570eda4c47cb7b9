"""Every library module imports on its own, without the entry module or the timing folder."""

import os
import subprocess
import sys

SCRIPT = """
import importlib, pkgutil, sys
import terrasift
names = [m.name for m in pkgutil.walk_packages(terrasift.__path__, "terrasift.")]
assert len(names) > 20
for name in names:
    importlib.import_module(name)
assert "__spark_entry__" not in sys.modules
assert not any(name.startswith("_checks") for name in sys.modules)
"""


def test_every_module_imports():
    top = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", SCRIPT], cwd=top, check=True)
