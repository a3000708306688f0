"""Run small Spark jobs concurrently, since query planning dominates their runtime."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor


def submit_selected_jobs(
    request, run_job: Callable[[str], object]
) -> dict[str, Future]:
    """Return a ``run_job`` future per ``job_name`` in the selected tests using the calling fixture."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    job_names = dict.fromkeys(test.callspec.params["job_name"] for test in tests)
    with ThreadPoolExecutor(6) as pool:
        return {job_name: pool.submit(run_job, job_name) for job_name in job_names}
