"""Run a user-supplied model in a child process of the Python worker.

A call that hangs in native code cannot be interrupted, and one that crashes kills its process. With process isolation,
either fails only one call: the child is terminated, and the next call reloads the model in a new one. Otherwise the
child lives as long as its worker and is reused across tasks.
"""

import os
import signal
import sys
import traceback
from collections.abc import Callable, Sequence
from multiprocessing.connection import Connection, Pipe
from types import ModuleType

# A (UTF-8 encoded answer, error message) pair, of which at most one is set.
InferenceResult = tuple[bytes | None, str | None]

TIMEOUT_ERROR_PREFIX = "the model gave no answer within"

# Number of models cached per worker: enough for a text model and a PDF reader.
_MODELS_PER_WORKER = 2


class UnreadableInput(ValueError):
    """Non-retryable error that a model raises, or returns in place of an answer, if it cannot read a request."""


class ModelProcess:
    """Runs ``load_model`` in a child process and passes batches of requests to the function it returns."""

    def __init__(
        self,
        load_model: Callable[[], Callable[[list], Sequence]],
        load_timeout_seconds: float,
    ):
        self._load = load_model
        self._load_seconds = load_timeout_seconds
        self._pid = None

    @classmethod
    def of_worker(
        cls, name: str, load_model: Callable, load_timeout_seconds: float
    ) -> "ModelProcess":
        """Get or create this worker's process for the named model."""
        # This code is deserialized again for every task, so the cache is stored in sys.modules to persist across tasks.
        cache_module = sys.modules.setdefault(
            "filinglake_loaded_models", ModuleType("filinglake_loaded_models")
        )
        cache = vars(cache_module).setdefault("processes", {})
        cache[name] = cache.pop(name, None) or cls(load_model, load_timeout_seconds)
        while len(cache) > _MODELS_PER_WORKER:
            cache.pop(next(iter(cache))).stop()
        return cache[name]

    def call(
        self, requests: list, timeout_seconds: float
    ) -> list[InferenceResult] | str:
        """Return one result per request, or an error message if the whole call fails. Raise if model loading fails."""
        if self._pid is None:
            self._start()
        return self._exchange((requests, timeout_seconds), timeout_seconds)

    def stop(self) -> None:
        if self._pid is not None:
            os.kill(self._pid, signal.SIGKILL)
            os.waitpid(self._pid, 0)
            self._calls.close()
            self._replies.close()
            self._pid = None

    def _start(self) -> None:
        (request_conn, self._calls), (self._replies, response_conn) = Pipe(
            duplex=False
        ), Pipe(duplex=False)
        self._pid = os.fork()
        if not self._pid:
            try:
                self._calls.close()
                _serve(self._load, request_conn, response_conn)
            finally:
                os._exit(0)
        request_conn.close()
        response_conn.close()
        if error := self._exchange(self._load_seconds, self._load_seconds):
            self.stop()
            raise RuntimeError(f"the model could not be loaded: {error}")

    def _exchange(self, message: object, timeout_seconds: float):
        try:
            self._calls.send(message)
            if self._replies.poll(timeout_seconds):
                return self._replies.recv()
            error = f"{TIMEOUT_ERROR_PREFIX} {timeout_seconds:g} s"
        except (EOFError, OSError):
            error = "the model's process ended"
        except BaseException:
            self.stop()
            raise
        self.stop()
        return error


def _serve(
    load_model: Callable, request_conn: Connection, response_conn: Connection
) -> None:
    """Serve requests until the worker exits. SIGALRM kills this process if the worker exits while the model hangs."""
    signal.signal(signal.SIGALRM, signal.SIG_DFL)
    signal.alarm(int(request_conn.recv()) + 5)
    try:
        model, response = load_model(), None
    except Exception:
        model, response = None, traceback.format_exc()
    while True:
        signal.alarm(0)
        response_conn.send(response)
        requests, timeout_seconds = request_conn.recv()
        signal.alarm(int(timeout_seconds) + 5)
        try:
            response = [
                _to_inference_result(answer)
                for _, answer in zip(requests, model(list(requests)), strict=True)
            ]
        except Exception as error:
            response = _to_inference_result(error)[1]


def _to_inference_result(answer: str | Exception | None) -> InferenceResult:
    if not isinstance(answer, Exception):
        return None if answer is None else answer.encode(errors="replace"), None
    # Compare by class name, since the model may have imported the class while this code has its own pickled copy.
    is_unreadable = UnreadableInput.__name__ in (
        base.__name__ for base in type(answer).__mro__
    )
    return None, ascii(UnreadableInput(*answer.args) if is_unreadable else answer)
