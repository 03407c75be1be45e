"""Run parametrised test cases concurrently. Small jobs are limited mostly by query planning, not available cores."""

from concurrent.futures import ThreadPoolExecutor
from functools import wraps
from inspect import Parameter, signature

MAX_CONCURRENT_CASES = 4


def side_by_side(test):
    """Submit all selected cases of `test` to a thread pool when the first runs. Its fixtures must be session-scoped."""
    futures = {}

    @wraps(test)
    def wrapper(request, **kwargs):
        if not futures:
            # pytest creates its base temp directory lazily, so create it now to avoid a race between threads.
            request.getfixturevalue("tmp_path_factory").getbasetemp()
            pool = ThreadPoolExecutor(MAX_CONCURRENT_CASES)
            request.session.addfinalizer(lambda: pool.shutdown(cancel_futures=True))
            for item in request.session.items:
                if item.function is request.function:
                    futures[item] = pool.submit(test, **kwargs | item.callspec.params)
        futures[request.node].result()

    parameters = [
        *signature(test).parameters.values(),
        Parameter("request", Parameter.KEYWORD_ONLY),
    ]
    wrapper.__signature__ = signature(test).replace(parameters=parameters)
    return wrapper
