"""Run independent checks concurrently, since each uses only one core on small datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

WORKERS = 6


def get_selected_params(request, test_func):
    """Return the parameters of each ``test_func`` case selected in this pytest session."""
    return [
        item.callspec.params
        for item in request.session.items
        if item.function is test_func
    ]


def run_concurrently(func, cases):
    """Map each case to a completed future for ``func(case)``. Calling ``result()`` re-raises any exception."""
    with ThreadPoolExecutor(WORKERS) as pool:
        return {case: pool.submit(func, case) for case in cases}
