"""Memory of Python tasks over record batches."""

from __future__ import annotations

import os

import numpy as np

from xsmom.llm.tables import tidy


def _held() -> int:
    """MB of memory that this process holds."""
    with open("/proc/self/statm") as f:
        return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20


def test_freed_memory_is_handed_back_when_a_task_ends():
    last = []

    def task(batches):
        blocks = [np.ones(8000) for _ in range(2000)]  # 128 MB
        last.append(np.ones(8000))  # what lies above the freed blocks keeps them from being handed back by themselves
        del blocks
        yield from ([_held()] for _ in batches)

    ((during,),) = tidy(task)(iter([None]))
    assert _held() < during - 64
