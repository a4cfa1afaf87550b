"""Every library module imports on its own."""

import importlib
import pkgutil

import logloom


def test_all_modules_import():
    names = [m.name for m in pkgutil.walk_packages(logloom.__path__, "logloom.")]
    assert len(names) > 20
    for name in names:
        importlib.import_module(name)
