"""A transport made up for the tests: a pure function of the URL that opens no socket.

``ok`` hosts answer 200 with a small JSON body, ``limited`` answers 429 with a JSON
error body, ``html`` answers 200 with markup, and any other host fails to resolve.
"""

from __future__ import annotations


def transport(url: str, timeout: float) -> tuple[int, str]:
    host = url.split("://", 1)[-1].split("/", 1)[0]
    if host == "ok.test":
        return 200, '{"id": "%s"}' % url.rsplit("/", 1)[-1]
    if host == "limited.test":
        return 429, '{"message": "slow down"}'
    if host == "html.test":
        return 200, "<html>"
    raise ConnectionError(f"cannot resolve {host}")
