"""Mock API that returns scripted responses. No network is used, and all responses are synthetic."""

from pathlib import Path
from urllib.parse import unquote

from orderlake.sources.fetch import Fetcher
from tests.shop import ERROR


def window(start: str, end: str) -> str:
    return (
        f"$filter=creationtime ge datetime'{start}' and creationtime lt datetime'{end}'"
    )


def make_scripted_fetcher(
    responses_by_path: dict, request_log: Path | None = None, attempts: int = 3
) -> Fetcher:
    """Create a fetcher that maps each path to a fixed body or a list of responses indexed by attempt.

    A response of None simulates a connection reset. Each requested path is appended as a line to ``request_log``.
    """

    def send(request):
        assert not set(request["path"]) & set(" |#")
        if request_log:
            with request_log.open("a") as log_file:
                log_file.write(f"{unquote(request['path'])}\n")
        responses = responses_by_path.get(unquote(request["path"]), [(404, ERROR)])
        response = (
            (200, responses)
            if isinstance(responses, str)
            else responses[min(request["attempt"], len(responses)) - 1]
        )
        if response is None:
            raise ConnectionResetError
        return response

    return Fetcher(
        lambda: send, tasks=2, threads=3, attempts=attempts, backoff_seconds=0
    )
