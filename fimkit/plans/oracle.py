"""DuckDB SQL stating the expected result of jobs that SQL can state exactly.

Each ``<name>.sql`` file beside this module computes the same result as the
job of that name, over tables registered as views under their own names.
Tests run both and compare.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def oracle_queries() -> dict[str, str]:
    """``{job name: SQL text}`` for every expected-result query shipped with the package."""
    out = {}
    if os.path.isdir(_HERE):
        for f in sorted(os.listdir(_HERE)):
            if f.endswith(".sql"):
                with open(os.path.join(_HERE, f)) as fh:
                    out[f[:-4]] = fh.read()
    return out
