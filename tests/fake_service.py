"""A service made up for the tests: the URL says which of its requests succeed."""

import time


def answer(url: str, request: int) -> dict:
    """``ok-at-N`` fails until its N-th request. The body tells when it was asked."""
    asked = f'{{"asked": {int(time.time() * 1e6)}}}'
    if url.startswith("down"):
        return {"status_code": None, "elapsed_ms": 100, "body": None, "error": "no route"}
    ok = request >= int(url.rpartition("-")[2])
    return {"status_code": 200 if ok else 503, "elapsed_ms": 40, "body": asked, "error": None}
