"""Look up a job by name across the job modules (the tests do not use the entry file)."""

from __future__ import annotations

from fimkit.plans import baskets, collisions, products, study, sweeps
from fimkit.streaming import basket_stream, event_stream

MODULES = (collisions, products, baskets, study, sweeps, basket_stream, event_stream)


def job(name: str):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
