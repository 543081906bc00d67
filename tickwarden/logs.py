"""Logging with run and stage context."""

import logging
import uuid


def new_run_id() -> str:
    """Generate a correlation id for a run's rows, metrics and log messages."""
    return str(uuid.uuid4())


class StageLogger(logging.LoggerAdapter):
    """Prefixes each message with the run id and stage, so a run can be traced through interleaved logs."""

    def __init__(self, stage: str, run_id: str) -> None:
        super().__init__(
            logging.getLogger("tickwarden"), {"stage": stage, "run_id": run_id}
        )

    def log(self, level: int, msg: str, *args: object, **kwargs: object) -> None:
        super().log(
            level,
            "run=%s stage=%s " + msg,
            self.extra["run_id"],
            self.extra["stage"],
            *args,
            **kwargs
        )
