"""Run a job as named steps, so that a failure identifies its step and aborts the job."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

log = logging.getLogger("revisit")


class StepFailed(RuntimeError):
    """Raised when a job fails in ``step``. The original exception is the ``__cause__``."""

    def __init__(self, step: str, cause: Exception) -> None:
        super().__init__(f"failed to {step}: {cause}")
        self.step = step


@contextmanager
def step(name: str) -> Iterator[None]:
    """Log the duration of a named step and wrap any error in ``StepFailed``.

    Spark evaluates lazily, so a step should include the action that triggers its work. When steps
    are nested, a failure is attributed to the innermost one.
    """
    start_time = time.monotonic()
    try:
        yield
    except StepFailed:
        raise
    except Exception as error:
        log.error("failed to %s: %s", name, error)
        raise StepFailed(name, error) from error
    log.info("%s: done in %.1f s", name, time.monotonic() - start_time)
